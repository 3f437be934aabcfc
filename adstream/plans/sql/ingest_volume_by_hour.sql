-- Per topic and broker hour: deliveries, distinct messages, redeliveries, malformed.
WITH m AS (SELECT topic, "partition", "offset", count(*) AS copies, any_value("timestamp") AS bt,
                  any_value(value) AS value
           FROM event_messages GROUP BY topic, "partition", "offset"),
j AS (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS s FROM m),
k AS (SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS obj FROM j),
d AS (SELECT topic, date_trunc('hour', timezone('UTC', bt)) AS hour, copies,
  value IS NULL OR NOT obj
  OR (CASE WHEN json_type(s, '$.ad_id') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract(s, '$.ad_id')::VARCHAR AS INTEGER) END) IS NULL
  OR (CASE WHEN json_type(s, '$.timestamp') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(s, '$.timestamp'),
                '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
           THEN TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)
           WHEN json_type(s, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(json_extract(s, '$.timestamp')::VARCHAR AS BIGINT)
                BETWEEN -62135596800 AND 253402300799
           THEN to_timestamp(TRY_CAST(json_extract(s, '$.timestamp')::VARCHAR AS BIGINT)) END) IS NULL
  OR json_type(s, '$.uuid') IS DISTINCT FROM 'VARCHAR' AS bad
  FROM k)
SELECT topic, hour, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       (sum(copies) - count(*))::BIGINT AS redelivered, count(*) FILTER (WHERE bad) AS malformed
FROM d GROUP BY topic, hour
