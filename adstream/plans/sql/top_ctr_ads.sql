-- The best 500 ads of the 48-hour CTR report, ranked.
WITH params AS (SELECT date_trunc('second', now() - INTERVAL 48 HOUR) AS cutoff),
v AS (SELECT ad_id, count(*) AS count_view FROM ad_views, params
      WHERE "timestamp" >= cutoff GROUP BY ad_id),
c AS (SELECT ad_id, count(*) AS count_click FROM ad_clicks, params
      WHERE "timestamp" >= cutoff AND ad_id IS NOT NULL GROUP BY ad_id),
r AS (SELECT v.ad_id, v.count_view, c.count_click,
             coalesce(c.count_click::DOUBLE / v.count_view, 0.0) AS "CTR"
      FROM v LEFT JOIN c ON v.ad_id = c.ad_id)
SELECT CAST(row_number() OVER (ORDER BY "CTR" DESC, ad_id ASC NULLS LAST) AS INTEGER) AS rank,
       ad_id, count_view, count_click, "CTR"
FROM r ORDER BY rank LIMIT 500
