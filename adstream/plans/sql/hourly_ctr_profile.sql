-- Site-wide views, clicks and CTR by UTC hour of day.
WITH e AS (SELECT "timestamp", true AS is_view FROM ad_views
           UNION ALL SELECT "timestamp", false FROM ad_clicks)
SELECT CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour_of_day,
       count(*) FILTER (WHERE is_view) AS views, count(*) FILTER (WHERE NOT is_view) AS clicks,
       (count(*) FILTER (WHERE NOT is_view))::DOUBLE / nullif(count(*) FILTER (WHERE is_view), 0) AS ctr
FROM e WHERE "timestamp" IS NOT NULL GROUP BY 1
