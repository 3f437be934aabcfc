-- Click rows per ad since the 48-hour cutoff.
SELECT ad_id, count(*) AS count_click FROM ad_clicks
WHERE "timestamp" >= date_trunc('second', now() - INTERVAL 48 HOUR) GROUP BY ad_id
