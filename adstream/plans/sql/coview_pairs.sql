-- Ad pairs viewed by the same user on the same UTC day, with at least 2 such users.
WITH u AS (SELECT DISTINCT uuid, CAST(timezone('UTC', "timestamp") AS DATE) AS d, ad_id FROM ad_views
           WHERE ad_id IS NOT NULL AND "timestamp" IS NOT NULL AND uuid IS NOT NULL)
SELECT a.ad_id AS ad_a, b.ad_id AS ad_b, count(DISTINCT a.uuid) AS users
FROM u a JOIN u b ON a.uuid = b.uuid AND a.d = b.d AND a.ad_id < b.ad_id
GROUP BY 1, 2 HAVING count(DISTINCT a.uuid) >= 2
