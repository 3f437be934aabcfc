-- Exact 10th, 50th and 90th percentile prices of current listings per make (the job approximates them).
WITH cur AS (SELECT code, car_name, car_brand, year, "time", price, mileage FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY "time" DESC NULLS LAST, price NULLS LAST,
         mileage NULLS LAST, year NULLS LAST, car_name NULLS LAST, car_brand NULLS LAST) AS rn
  FROM ad_listings WHERE code IS NOT NULL) WHERE rn = 1),
k AS (SELECT car_brand, (CASE WHEN regexp_full_match(regexp_replace(price, '[,٬]', '', 'g'), '[0-9\x{06F0}-\x{06F9}\x{0660}-\x{0669}]+') AND TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) > 0 THEN TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) END) AS value FROM cur)
SELECT car_brand, count(*) AS listings, quantile_disc(value, 0.1) AS p10,
       quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.9) AS p90
FROM k WHERE car_brand IS NOT NULL AND value IS NOT NULL GROUP BY car_brand
