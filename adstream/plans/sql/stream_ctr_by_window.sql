-- Views, clicks and CTR per ad in 30-minute UTC windows with at least one view.
WITH e AS (SELECT ad_id, "timestamp", true AS is_view FROM ad_views
           UNION ALL SELECT ad_id, "timestamp", false FROM ad_clicks),
w AS (SELECT time_bucket(INTERVAL 30 MINUTE, "timestamp") AS window_start, ad_id,
             count(*) FILTER (WHERE is_view) AS views, count(*) FILTER (WHERE NOT is_view) AS clicks
      FROM e WHERE ad_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL)
SELECT window_start, ad_id, views, clicks, clicks::DOUBLE / views AS ctr FROM w WHERE views > 0
