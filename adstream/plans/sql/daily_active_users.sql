-- Distinct viewers, clickers and users per UTC day.
WITH e AS (SELECT "timestamp", uuid, true AS is_view FROM ad_views
           UNION ALL SELECT "timestamp", uuid, false FROM ad_clicks)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       count(DISTINCT uuid) FILTER (WHERE is_view) AS viewers,
       count(DISTINCT uuid) FILTER (WHERE NOT is_view) AS clickers,
       count(DISTINCT uuid) AS users
FROM e WHERE uuid IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1
