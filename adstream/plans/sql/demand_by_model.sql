-- Listings of each make and model and the traffic of their ads.
WITH cur AS (SELECT code, car_name, car_brand, year, "time", price, mileage FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY "time" DESC NULLS LAST, price NULLS LAST,
         mileage NULLS LAST, year NULLS LAST, car_name NULLS LAST, car_brand NULLS LAST) AS rn
  FROM ad_listings WHERE code IS NOT NULL) WHERE rn = 1),
ads AS (SELECT ad_id, car_brand, car_name FROM listing_ads JOIN cur USING (code)),
v AS (SELECT car_brand, car_name, count(*) AS views, count(DISTINCT uuid) AS viewers
      FROM ad_views JOIN ads USING (ad_id) GROUP BY ALL),
k AS (SELECT car_brand, car_name, count(*) AS clicks FROM ad_clicks JOIN ads USING (ad_id) GROUP BY ALL),
m AS (SELECT car_brand, car_name, count(*) AS listings FROM cur GROUP BY ALL)
SELECT m.car_brand, m.car_name, listings, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers,
       coalesce(clicks, 0) AS clicks, coalesce(clicks / views, 0.0) AS "CTR"
FROM m LEFT JOIN v ON v.car_brand IS NOT DISTINCT FROM m.car_brand AND v.car_name IS NOT DISTINCT FROM m.car_name
LEFT JOIN k ON k.car_brand IS NOT DISTINCT FROM m.car_brand AND k.car_name IS NOT DISTINCT FROM m.car_name
