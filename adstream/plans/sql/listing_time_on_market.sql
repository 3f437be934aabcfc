-- Per code: first and last stored time, days between, rows, relistings, first and last price.
WITH k AS (SELECT * FROM ad_listings WHERE code IS NOT NULL AND "time" IS NOT NULL),
f AS (SELECT code, "time" AS first_time, price AS first_price FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY "time", price NULLS LAST) AS rn FROM k)
      WHERE rn = 1),
l AS (SELECT code, "time" AS last_time, price AS last_price FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY "time" DESC, price NULLS LAST) AS rn FROM k)
      WHERE rn = 1),
c AS (SELECT code, count(*) AS stored_rows, count(DISTINCT "time") - 1 AS relistings FROM k GROUP BY code)
SELECT code, first_time, last_time,
       (epoch_us(last_time) - epoch_us(first_time)) / 86400000000.0 AS days_on_market,
       stored_rows, relistings, first_price, last_price
FROM f JOIN l USING (code) JOIN c USING (code)
