-- Each complete click's latest view by the same user of the same ad within the 48 hours before.
WITH c AS (SELECT ad_id, "timestamp", uuid, row_number() OVER () AS rid FROM ad_clicks
           WHERE ad_id IS NOT NULL AND "timestamp" IS NOT NULL AND uuid IS NOT NULL),
m AS (SELECT c.rid, max(v."timestamp") AS last_view FROM c JOIN ad_views v
        ON v.ad_id = c.ad_id AND v.uuid = c.uuid AND v."timestamp" <= c."timestamp"
       AND v."timestamp" >= c."timestamp" - INTERVAL 48 HOUR
      GROUP BY c.rid)
SELECT c.ad_id, c."timestamp", c.uuid, m.last_view,
       (epoch_us(c."timestamp") - epoch_us(m.last_view)) / 1e6 AS latency_seconds
FROM c JOIN m USING (rid)
