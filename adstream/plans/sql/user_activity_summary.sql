-- Per user token: views, clicks, distinct ads viewed, first and last activity.
WITH e AS (SELECT ad_id, "timestamp", uuid, true AS is_view FROM ad_views
           UNION ALL SELECT ad_id, "timestamp", uuid, false FROM ad_clicks)
SELECT uuid, count(*) FILTER (WHERE is_view) AS views, count(*) FILTER (WHERE NOT is_view) AS clicks,
       count(DISTINCT ad_id) FILTER (WHERE is_view) AS ads_viewed,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM e WHERE uuid IS NOT NULL GROUP BY uuid
