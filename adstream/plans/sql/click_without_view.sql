-- Complete click rows with no view of the same ad by the same user in the 48 hours before.
SELECT c.ad_id, c."timestamp", c.uuid FROM ad_clicks c
WHERE c.ad_id IS NOT NULL AND c."timestamp" IS NOT NULL AND c.uuid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ad_views v
                  WHERE v.ad_id = c.ad_id AND v.uuid = c.uuid
                    AND v."timestamp" >= c."timestamp" - INTERVAL 48 HOUR
                    AND v."timestamp" <= c."timestamp")
