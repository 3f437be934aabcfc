-- Ads holding at least 1% of all view rows with a non-NULL ad.
WITH c AS (SELECT ad_id, count(*) AS views_approx FROM ad_views WHERE ad_id IS NOT NULL GROUP BY ad_id)
SELECT ad_id, views_approx FROM c
WHERE views_approx >= 0.01 * (SELECT count(*) FROM ad_views WHERE ad_id IS NOT NULL)
