-- Current listings per (make, model), per make and overall.
WITH cur AS (SELECT code, car_name, car_brand, year, "time", price, mileage FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY "time" DESC NULLS LAST, price NULLS LAST,
         mileage NULLS LAST, year NULLS LAST, car_name NULLS LAST, car_brand NULLS LAST) AS rn
  FROM ad_listings WHERE code IS NOT NULL) WHERE rn = 1)
SELECT 'model' AS level, car_brand, car_name, count(*) AS listings FROM cur GROUP BY car_brand, car_name
UNION ALL SELECT 'brand', car_brand, NULL, count(*) FROM cur GROUP BY car_brand
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM cur
