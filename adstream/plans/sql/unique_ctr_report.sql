-- Distinct clickers / distinct viewers per viewed ad over the 48 hours before now.
WITH params AS (SELECT date_trunc('second', now() - INTERVAL 48 HOUR) AS cutoff),
v AS (SELECT ad_id, count(DISTINCT uuid) AS count_unique_uuid_view FROM ad_views, params
      WHERE "timestamp" >= cutoff GROUP BY ad_id),
c AS (SELECT ad_id, count(DISTINCT uuid) AS count_unique_uuid_click FROM ad_clicks, params
      WHERE "timestamp" >= cutoff AND ad_id IS NOT NULL GROUP BY ad_id)
SELECT v.ad_id, v.count_unique_uuid_view, c.count_unique_uuid_click,
       coalesce(c.count_unique_uuid_click::DOUBLE / nullif(v.count_unique_uuid_view, 0), 0.0)
         AS "CTR_unique_uuid"
FROM v LEFT JOIN c ON v.ad_id = c.ad_id
ORDER BY "CTR_unique_uuid" DESC, v.ad_id ASC NULLS LAST
