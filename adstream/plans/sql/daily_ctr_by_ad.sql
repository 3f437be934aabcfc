-- Views, clicks and CTR per ad and UTC day.
WITH e AS (SELECT ad_id, "timestamp", true AS is_view FROM ad_views
           UNION ALL SELECT ad_id, "timestamp", false FROM ad_clicks)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, ad_id,
       count(*) FILTER (WHERE is_view) AS views, count(*) FILTER (WHERE NOT is_view) AS clicks,
       (count(*) FILTER (WHERE NOT is_view))::DOUBLE / nullif(count(*) FILTER (WHERE is_view), 0) AS ctr
FROM e WHERE ad_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
