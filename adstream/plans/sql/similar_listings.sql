-- The five other current listings of the same make and model that are closest in price.
WITH cur AS (SELECT code, car_name, car_brand, year, "time", price, mileage FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY "time" DESC NULLS LAST, price NULLS LAST,
         mileage NULLS LAST, year NULLS LAST, car_name NULLS LAST, car_brand NULLS LAST) AS rn
  FROM ad_listings WHERE code IS NOT NULL) WHERE rn = 1),
k AS (SELECT code, car_brand, car_name, (CASE WHEN regexp_full_match(regexp_replace(price, '[,٬]', '', 'g'), '[0-9\x{06F0}-\x{06F9}\x{0660}-\x{0669}]+') AND TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) > 0 THEN TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) END) AS value FROM cur
      WHERE car_brand IS NOT NULL AND car_name IS NOT NULL)
SELECT a.code, CAST(row_number() OVER (PARTITION BY a.code ORDER BY abs(b.value - a.value), b.code) AS INTEGER) AS rank,
       b.code AS similar_code, b.value - a.value AS price_difference
FROM k a JOIN k b ON a.car_brand = b.car_brand AND a.car_name = b.car_name AND a.code <> b.code
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.code ORDER BY abs(b.value - a.value), b.code) <= 5
