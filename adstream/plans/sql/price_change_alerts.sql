-- Users who viewed a listing, under any of its ads, in the week before its price was cut.
WITH d AS (SELECT DISTINCT code, "time", (CASE WHEN regexp_full_match(regexp_replace(price, '[,٬]', '', 'g'), '[0-9\x{06F0}-\x{06F9}\x{0660}-\x{0669}]+') AND TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) > 0 THEN TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) END) AS value FROM ad_listings
           WHERE code IS NOT NULL AND "time" IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(price, '[,٬]', '', 'g'), '[0-9\x{06F0}-\x{06F9}\x{0660}-\x{0669}]+') AND TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) > 0 THEN TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) END) IS NOT NULL),
l AS (SELECT *, lag(value) OVER (PARTITION BY code ORDER BY "time", value) AS old_price FROM d),
cuts AS (SELECT code, "time", old_price, value AS new_price FROM l WHERE value < old_price)
SELECT v.uuid, c.code, c."time" AS drop_time, max(v."timestamp") AS last_viewed, c.old_price, c.new_price
FROM cuts c JOIN listing_ads a ON a.code = c.code JOIN ad_views v ON v.ad_id = a.ad_id
WHERE v.uuid IS NOT NULL AND v."timestamp" >= c."time" - INTERVAL 7 DAY AND v."timestamp" < c."time"
GROUP BY ALL
