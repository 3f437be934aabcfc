-- Re-listings at a lower numeric price than the code's previous row.
WITH d AS (SELECT DISTINCT code, "time", (CASE WHEN regexp_full_match(regexp_replace(price, '[,٬]', '', 'g'), '[0-9\x{06F0}-\x{06F9}\x{0660}-\x{0669}]+') AND TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) > 0 THEN TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) END) AS value FROM ad_listings
           WHERE code IS NOT NULL AND "time" IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(price, '[,٬]', '', 'g'), '[0-9\x{06F0}-\x{06F9}\x{0660}-\x{0669}]+') AND TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) > 0 THEN TRY_CAST(translate(regexp_replace(price, '[,٬]', '', 'g'), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) END) IS NOT NULL),
l AS (SELECT *, lag(value) OVER (PARTITION BY code ORDER BY "time", value) AS old_price FROM d)
SELECT code, "time", old_price, value AS new_price,
       (old_price - value)::DOUBLE / old_price * 100.0 AS drop_pct
FROM l WHERE value < old_price
