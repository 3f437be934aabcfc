-- Exact distinct viewing users per ad over all history.
SELECT ad_id, count(DISTINCT uuid)::DOUBLE AS viewers_approx FROM ad_views
WHERE ad_id IS NOT NULL AND uuid IS NOT NULL GROUP BY ad_id
