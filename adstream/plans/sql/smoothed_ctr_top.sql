-- Top 100 ads by (clicks + 1) / (views + 50) over the 48 hours before now.
WITH params AS (SELECT date_trunc('second', now() - INTERVAL 48 HOUR) AS cutoff),
v AS (SELECT ad_id, count(*) AS views FROM ad_views, params
      WHERE "timestamp" >= cutoff AND ad_id IS NOT NULL GROUP BY ad_id),
c AS (SELECT ad_id, count(*) AS clicks FROM ad_clicks, params
      WHERE "timestamp" >= cutoff AND ad_id IS NOT NULL GROUP BY ad_id),
s AS (SELECT v.ad_id, v.views, coalesce(c.clicks, 0) AS clicks,
             (coalesce(c.clicks, 0) + 1.0) / (v.views + 50.0) AS smoothed_ctr
      FROM v LEFT JOIN c USING (ad_id))
SELECT CAST(row_number() OVER (ORDER BY smoothed_ctr DESC, ad_id) AS INTEGER) AS rank,
       ad_id, views, clicks, smoothed_ctr
FROM s ORDER BY rank LIMIT 100
