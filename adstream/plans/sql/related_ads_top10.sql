-- For each ad, the ten ads most co-viewed with it by the same users on the same day.
WITH u AS (SELECT DISTINCT uuid, CAST(timezone('UTC', "timestamp") AS DATE) AS d, ad_id FROM ad_views
           WHERE ad_id IS NOT NULL AND "timestamp" IS NOT NULL AND uuid IS NOT NULL),
p AS (SELECT a.ad_id, b.ad_id AS related_ad_id, count(DISTINCT a.uuid) AS users
      FROM u a JOIN u b ON a.uuid = b.uuid AND a.d = b.d AND a.ad_id <> b.ad_id
      GROUP BY 1, 2 HAVING count(DISTINCT a.uuid) >= 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY users DESC, related_ad_id) AS rank FROM p)
SELECT ad_id, CAST(rank AS INTEGER) AS rank, related_ad_id, users FROM r WHERE rank <= 10
