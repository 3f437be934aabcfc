-- The listing table loaded from every distinct listing message.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
                  CASE WHEN json_valid(decode(value)) THEN decode(value) END AS s
           FROM listing_messages),
a AS (SELECT *, unnest(range(CAST(json_array_length(s) AS BIGINT))) AS i FROM m WHERE json_type(s) = 'ARRAY'),
e AS (SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS pos,
             json_extract(s, '$[' || i || ']') AS e FROM a),
u AS (SELECT topic, "partition", "offset", pos, CASE json_type(e, '$.code') WHEN 'VARCHAR' THEN json_extract_string(e, '$.code') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.code')::VARCHAR END AS code,
       CASE json_type(e, '$.car_name') WHEN 'VARCHAR' THEN json_extract_string(e, '$.car_name') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.car_name')::VARCHAR END AS car_name,
       CASE json_type(e, '$.car_brand') WHEN 'VARCHAR' THEN json_extract_string(e, '$.car_brand') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.car_brand')::VARCHAR END AS car_brand,
       CASE json_type(e, '$.year') WHEN 'VARCHAR' THEN json_extract_string(e, '$.year') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.year')::VARCHAR END AS year,
       CASE json_type(e, '$.price') WHEN 'VARCHAR' THEN json_extract_string(e, '$.price') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.price')::VARCHAR END AS price,
       CASE json_type(e, '$.mileage') WHEN 'VARCHAR' THEN json_extract_string(e, '$.mileage') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.mileage')::VARCHAR END AS mileage,
       CASE json_type(e, '$.time') WHEN 'VARCHAR' THEN json_extract_string(e, '$.time') WHEN 'NULL' THEN NULL ELSE json_extract(e, '$.time')::VARCHAR END AS t
      FROM e WHERE json_type(e) = 'OBJECT'),
listing AS (SELECT topic, "partition", "offset", pos, code, car_name, car_brand, year,
       CASE WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S') END AS "time", price, mileage FROM u)
SELECT code, car_name, car_brand, year, "time", price, mileage FROM listing
