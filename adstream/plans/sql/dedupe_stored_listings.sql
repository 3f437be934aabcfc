-- Distinct rows of the stored listing table.
SELECT DISTINCT code, car_name, car_brand, year, "time", price, mileage FROM ad_listings
