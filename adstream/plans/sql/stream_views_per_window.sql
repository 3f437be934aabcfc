-- Views per ad in 30-minute UTC windows over all rows.
SELECT time_bucket(INTERVAL 30 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 30 MINUTE, "timestamp") + INTERVAL 30 MINUTE AS window_end,
       ad_id, count(*) AS views
FROM ad_views WHERE ad_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
