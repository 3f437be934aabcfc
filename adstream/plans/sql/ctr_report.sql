-- Views, clicks and CTR per viewed ad over the 48 hours before now, best first.
WITH params AS (SELECT date_trunc('second', now() - INTERVAL 48 HOUR) AS cutoff),
v AS (SELECT ad_id, count(*) AS count_view FROM ad_views, params
      WHERE "timestamp" >= cutoff GROUP BY ad_id),
c AS (SELECT ad_id, count(*) AS count_click FROM ad_clicks, params
      WHERE "timestamp" >= cutoff AND ad_id IS NOT NULL GROUP BY ad_id)
SELECT v.ad_id, v.count_view, c.count_click,
       coalesce(c.count_click::DOUBLE / v.count_view, 0.0) AS "CTR"
FROM v LEFT JOIN c ON v.ad_id = c.ad_id
ORDER BY "CTR" DESC, v.ad_id ASC NULLS LAST
