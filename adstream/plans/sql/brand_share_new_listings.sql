-- Daily count and share of new listings per make.
WITH p AS (SELECT DISTINCT ON (feed_id, poll_seq) feed_id, poll_seq, fetched_at,
                  CASE WHEN json_valid(body) THEN body END AS s FROM search_pages),
r AS (SELECT *, unnest(range(CAST(json_array_length(s, '$.data.ads') AS BIGINT))) AS i FROM p
      WHERE json_type(s) = 'OBJECT' AND json_type(s, '$.data.ads') = 'ARRAY'),
el AS (SELECT feed_id, poll_seq, fetched_at, CAST(i AS INTEGER) AS pos,
              json_extract(s, '$.data.ads[' || i || ']') AS e FROM r),
ads AS (SELECT feed_id, poll_seq, fetched_at, pos, CASE json_type(e, '$.type') WHEN 'VARCHAR' THEN json_extract_string(e, '$.type') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.type')::VARCHAR END AS type,
               CASE json_type(e, '$.detail.code') WHEN 'VARCHAR' THEN json_extract_string(e, '$.detail.code') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.detail.code')::VARCHAR END AS code, CASE json_type(e, '$.detail.title') WHEN 'VARCHAR' THEN json_extract_string(e, '$.detail.title') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.detail.title')::VARCHAR END AS title,
               CASE json_type(e, '$.detail.year') WHEN 'VARCHAR' THEN json_extract_string(e, '$.detail.year') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.detail.year')::VARCHAR END AS year, CASE json_type(e, '$.price.price') WHEN 'VARCHAR' THEN json_extract_string(e, '$.price.price') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.price.price')::VARCHAR END AS price,
               CASE json_type(e, '$.detail.mileage') WHEN 'VARCHAR' THEN json_extract_string(e, '$.detail.mileage') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.detail.mileage')::VARCHAR END AS mileage
        FROM el WHERE CASE json_type(e, '$.type') WHEN 'VARCHAR' THEN json_extract_string(e, '$.type') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.type')::VARCHAR END IS DISTINCT FROM 'banner'),
prev AS (SELECT DISTINCT feed_id, poll_seq + 1 AS poll_seq, code FROM ads WHERE code IS NOT NULL),
new_ads AS (SELECT a.* FROM ads a ANTI JOIN prev b
            ON a.feed_id = b.feed_id AND a.poll_seq = b.poll_seq AND a.code = b.code),
reasoned AS (SELECT *, CASE WHEN code IS NULL THEN 'code'
            WHEN title IS NULL OR NOT contains(title, '، ') THEN 'title'
            WHEN year IS NULL THEN 'year' WHEN price IS NULL THEN 'price'
            WHEN mileage IS NULL OR (CASE WHEN contains(mileage, 'کارکرده') OR contains(mileage, 'صفر') THEN '0' WHEN regexp_full_match(replace(split_part(mileage, ' ', 1), ',', ''), '[0-9\x{06F0}-\x{06F9}\x{0660}-\x{0669}]+') THEN CAST(TRY_CAST(translate(replace(split_part(mileage, ' ', 1), ',', ''), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) AS VARCHAR) END) IS NULL THEN 'mileage' END AS reason FROM new_ads),
listings AS (SELECT feed_id, poll_seq, pos, code,
       regexp_replace(string_split(title, '، ')[2], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS car_name,
       regexp_replace(string_split(title, '، ')[1], '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS car_brand,
       regexp_replace(year, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS year, date_trunc('second', fetched_at) AS "time",
       replace(price, ',', '') AS price, CASE WHEN contains(mileage, 'کارکرده') OR contains(mileage, 'صفر') THEN '0' WHEN regexp_full_match(replace(split_part(mileage, ' ', 1), ',', ''), '[0-9\x{06F0}-\x{06F9}\x{0660}-\x{0669}]+') THEN CAST(TRY_CAST(translate(replace(split_part(mileage, ' ', 1), ',', ''), '۰۱۲۳۴۵۶۷۸۹٠١٢٣٤٥٦٧٨٩', '01234567890123456789') AS BIGINT) AS VARCHAR) END AS mileage
       FROM reasoned WHERE reason IS NULL),
b AS (SELECT CAST(timezone('UTC', "time") AS DATE) AS listing_date, car_brand, count(*) AS listings
      FROM listings GROUP BY ALL)
SELECT *, listings::DOUBLE / sum(listings) OVER (PARTITION BY listing_date) AS share FROM b
