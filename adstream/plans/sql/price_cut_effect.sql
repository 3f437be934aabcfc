-- Views and clicks of a listing's ads in the week before and the week after each price cut.
WITH d AS (SELECT DISTINCT code, "time", (CASE WHEN regexp_full_match(regexp_replace(price, '[,٬]', '', 'g'), '[0-9\x{06F0}-\x{06F9}\x{0660}-\x{0669}]+') AND TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) > 0 THEN TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) END) AS value FROM ad_listings
           WHERE code IS NOT NULL AND "time" IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(price, '[,٬]', '', 'g'), '[0-9\x{06F0}-\x{06F9}\x{0660}-\x{0669}]+') AND TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) > 0 THEN TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) END) IS NOT NULL),
l AS (SELECT *, lag(value) OVER (PARTITION BY code ORDER BY "time", value) AS old_price FROM d),
cuts AS (SELECT code, "time", old_price, value AS new_price FROM l WHERE value < old_price)
SELECT code, "time", old_price, new_price,
       (SELECT count(*) FROM ad_views e JOIN listing_ads a ON a.ad_id = e.ad_id
        WHERE a.code = c.code AND e."timestamp" >= c."time" - INTERVAL 7 DAY AND e."timestamp" < c."time") AS views_before,
       (SELECT count(*) FROM ad_views e JOIN listing_ads a ON a.ad_id = e.ad_id
        WHERE a.code = c.code AND e."timestamp" >= c."time" AND e."timestamp" < c."time" + INTERVAL 7 DAY) AS views_after,
       (SELECT count(*) FROM ad_clicks e JOIN listing_ads a ON a.ad_id = e.ad_id
        WHERE a.code = c.code AND e."timestamp" >= c."time" - INTERVAL 7 DAY AND e."timestamp" < c."time") AS clicks_before,
       (SELECT count(*) FROM ad_clicks e JOIN listing_ads a ON a.ad_id = e.ad_id
        WHERE a.code = c.code AND e."timestamp" >= c."time" AND e."timestamp" < c."time" + INTERVAL 7 DAY) AS clicks_after
FROM cuts c
