-- Half-hourly snapshots of the 48-hour CTR report over the last day up to now;
-- snapshot t covers [t - 48h, t).
WITH params AS (SELECT time_bucket(INTERVAL 30 MINUTE, now()) AS end_t),
grid AS (SELECT unnest(generate_series(end_t - INTERVAL 24 HOUR, end_t, INTERVAL 30 MINUTE)) AS t
         FROM params),
v AS (SELECT g.t, e.ad_id, count(*) AS count_view FROM grid g JOIN ad_views e
        ON e."timestamp" >= g.t - INTERVAL 48 HOUR AND e."timestamp" < g.t GROUP BY g.t, e.ad_id),
c AS (SELECT g.t, e.ad_id, count(*) AS count_click FROM grid g JOIN ad_clicks e
        ON e."timestamp" >= g.t - INTERVAL 48 HOUR AND e."timestamp" < g.t
      WHERE e.ad_id IS NOT NULL GROUP BY g.t, e.ad_id)
SELECT v.t AS snapshot_time, v.ad_id, v.count_view, c.count_click,
       coalesce(c.count_click::DOUBLE / v.count_view, 0.0) AS "CTR"
FROM v LEFT JOIN c ON v.t = c.t AND v.ad_id = c.ad_id
