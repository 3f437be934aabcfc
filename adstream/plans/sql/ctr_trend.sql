-- Each ad's CTR in [now - 48h, now) against [now - 96h, now - 48h).
WITH params AS (SELECT now() AS as_of),
e AS (SELECT ad_id, "timestamp", true AS is_view FROM ad_views
      UNION ALL SELECT ad_id, "timestamp", false FROM ad_clicks),
w AS (SELECT ad_id, is_view, "timestamp" >= as_of - INTERVAL 48 HOUR AS is_now FROM e, params
      WHERE ad_id IS NOT NULL AND "timestamp" >= as_of - INTERVAL 96 HOUR AND "timestamp" < as_of),
a AS (SELECT ad_id,
             count(*) FILTER (WHERE is_view AND is_now) AS views_now,
             count(*) FILTER (WHERE NOT is_view AND is_now) AS clicks_now,
             count(*) FILTER (WHERE is_view AND NOT is_now) AS views_prev,
             count(*) FILTER (WHERE NOT is_view AND NOT is_now) AS clicks_prev
      FROM w GROUP BY ad_id)
SELECT ad_id, views_now, clicks_now, clicks_now::DOUBLE / nullif(views_now, 0) AS ctr_now,
       views_prev, clicks_prev, clicks_prev::DOUBLE / nullif(views_prev, 0) AS ctr_prev,
       clicks_now::DOUBLE / nullif(views_now, 0) - clicks_prev::DOUBLE / nullif(views_prev, 0)
         AS ctr_change
FROM a WHERE views_now > 0 OR views_prev > 0
