-- Hours where an ad's views reach 5x its previous-24h hourly mean and at least 20.
WITH h AS (SELECT ad_id, date_trunc('hour', timezone('UTC', "timestamp")) AS hour_start, count(*) AS views
           FROM ad_views WHERE ad_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL),
b AS (SELECT a.ad_id, a.hour_start, a.views,
             coalesce((SELECT sum(p.views) FROM h p WHERE p.ad_id = a.ad_id
                       AND p.hour_start >= a.hour_start - INTERVAL 24 HOUR
                       AND p.hour_start < a.hour_start), 0) / 24.0 AS baseline
      FROM h a)
SELECT ad_id, hour_start, views, baseline FROM b WHERE views >= 20 AND views >= 5 * baseline
