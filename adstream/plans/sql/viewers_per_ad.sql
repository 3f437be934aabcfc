-- Distinct viewing users per ad since the 48-hour cutoff.
SELECT ad_id, count(DISTINCT uuid) AS count_unique_uuid_view FROM ad_views
WHERE "timestamp" >= date_trunc('second', now() - INTERVAL 48 HOUR) GROUP BY ad_id
