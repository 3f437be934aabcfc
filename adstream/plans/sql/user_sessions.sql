-- Sessions per user, split by more than 30 minutes of inactivity.
WITH e AS (SELECT ad_id, "timestamp", uuid, true AS is_view FROM ad_views
           UNION ALL SELECT ad_id, "timestamp", uuid, false FROM ad_clicks),
k AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                       OR "timestamp" - lag("timestamp") OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS starts
      FROM e WHERE uuid IS NOT NULL AND "timestamp" IS NOT NULL
      WINDOW w AS (PARTITION BY uuid ORDER BY "timestamp")),
s AS (SELECT *, sum(starts) OVER (PARTITION BY uuid ORDER BY "timestamp"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM k)
SELECT uuid, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events,
       count(*) FILTER (WHERE is_view) AS views, count(*) FILTER (WHERE NOT is_view) AS clicks,
       count(DISTINCT ad_id) AS ads
FROM s GROUP BY uuid, sid
