-- Price statistics of current listings per make, model and year.
WITH cur AS (SELECT code, car_name, car_brand, year, "time", price, mileage FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY "time" DESC NULLS LAST, price NULLS LAST,
         mileage NULLS LAST, year NULLS LAST, car_name NULLS LAST, car_brand NULLS LAST) AS rn
  FROM ad_listings WHERE code IS NOT NULL) WHERE rn = 1),
k AS (SELECT car_brand, car_name, translate(regexp_replace(year, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS year,
             (CASE WHEN regexp_full_match(regexp_replace(price, '[,٬]', '', 'g'), '[0-9\x{06F0}-\x{06F9}\x{0660}-\x{0669}]+') AND TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) > 0 THEN TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) END) AS value FROM cur)
SELECT car_brand, car_name, year, count(*) AS listings, min(value) AS min_price,
       max(value) AS max_price, avg(value) AS avg_price, quantile_cont(value, 0.5) AS median_price
FROM k WHERE car_brand IS NOT NULL AND car_name IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
GROUP BY car_brand, car_name, year
