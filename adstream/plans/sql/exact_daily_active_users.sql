-- Distinct users per UTC day over both tables (the job estimates it within 2%).
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, count(DISTINCT uuid)::DOUBLE AS users_approx
FROM (SELECT "timestamp", uuid FROM ad_views UNION ALL SELECT "timestamp", uuid FROM ad_clicks)
WHERE uuid IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1
