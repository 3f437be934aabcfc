-- Distinct viewing users per UTC hour (the job estimates it within 5%).
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(DISTINCT uuid)::DOUBLE AS users_approx
FROM ad_views WHERE uuid IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1
