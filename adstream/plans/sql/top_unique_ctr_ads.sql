-- The best 500 ads of the 48-hour distinct-user CTR report, ranked.
WITH params AS (SELECT date_trunc('second', now() - INTERVAL 48 HOUR) AS cutoff),
v AS (SELECT ad_id, count(DISTINCT uuid) AS count_unique_uuid_view FROM ad_views, params
      WHERE "timestamp" >= cutoff GROUP BY ad_id),
c AS (SELECT ad_id, count(DISTINCT uuid) AS count_unique_uuid_click FROM ad_clicks, params
      WHERE "timestamp" >= cutoff AND ad_id IS NOT NULL GROUP BY ad_id),
r AS (SELECT v.ad_id, v.count_unique_uuid_view, c.count_unique_uuid_click,
             coalesce(c.count_unique_uuid_click::DOUBLE / nullif(v.count_unique_uuid_view, 0), 0.0)
               AS "CTR_unique_uuid"
      FROM v LEFT JOIN c ON v.ad_id = c.ad_id)
SELECT CAST(row_number() OVER (ORDER BY "CTR_unique_uuid" DESC, ad_id ASC NULLS LAST) AS INTEGER)
         AS rank, ad_id, count_unique_uuid_view, count_unique_uuid_click, "CTR_unique_uuid"
FROM r ORDER BY rank LIMIT 500
