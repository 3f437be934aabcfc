-- The latest stored row per code.
WITH cur AS (SELECT code, car_name, car_brand, year, "time", price, mileage FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY "time" DESC NULLS LAST, price NULLS LAST,
         mileage NULLS LAST, year NULLS LAST, car_name NULLS LAST, car_brand NULLS LAST) AS rn
  FROM ad_listings WHERE code IS NOT NULL) WHERE rn = 1)
SELECT * FROM cur
