-- First price of each code and every later change.
WITH d AS (SELECT DISTINCT code, "time", price FROM ad_listings
           WHERE code IS NOT NULL AND "time" IS NOT NULL AND price IS NOT NULL),
l AS (SELECT *, lag(price) OVER (PARTITION BY code ORDER BY "time", price) AS previous_price FROM d)
SELECT code, "time", price, previous_price FROM l
WHERE previous_price IS NULL OR previous_price <> price
