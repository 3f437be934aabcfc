-- Every view and click with its listing as stored last before the event.
WITH e AS (SELECT 'view' AS kind, ad_id, "timestamp", uuid FROM ad_views
           UNION ALL SELECT 'click', ad_id, "timestamp", uuid FROM ad_clicks),
s AS (SELECT code, "time" AS listed_at, car_brand, car_name, year, price, mileage FROM ad_listings
      WHERE code IS NOT NULL AND "time" IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY code, "time" ORDER BY price NULLS LAST, mileage NULLS LAST,
                                 year NULLS LAST, car_name NULLS LAST, car_brand NULLS LAST) = 1),
c AS (SELECT e.*, a.code FROM e LEFT JOIN listing_ads a ON a.ad_id = e.ad_id)
SELECT kind, ad_id, "timestamp", uuid, c.code, listed_at, car_brand, car_name, year, price, mileage
FROM c ASOF LEFT JOIN s ON s.code = c.code AND c."timestamp" >= s.listed_at
