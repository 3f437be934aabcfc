-- Per (feed, code): first and last poll, polls present and entries.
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
d AS (SELECT DISTINCT feed_id, code, poll_seq FROM ads WHERE code IS NOT NULL),
x AS (SELECT d.*, p.poll_seq IS NULL AS entry FROM d LEFT JOIN d p
        ON p.feed_id = d.feed_id AND p.code = d.code AND p.poll_seq = d.poll_seq - 1)
SELECT feed_id, code, min(poll_seq) AS first_poll, max(poll_seq) AS last_poll,
       count(*) AS polls_present, count(*) FILTER (WHERE entry) AS entries
FROM x GROUP BY feed_id, code
