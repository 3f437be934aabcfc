-- One decoded event per distinct message of event_messages.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
                  CASE WHEN json_valid(decode(value)) THEN decode(value) END AS s
           FROM event_messages),
j AS (SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS obj FROM m)
SELECT topic, "partition", "offset",
  CASE WHEN obj AND json_type(s, '$.ad_id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(s, '$.ad_id')::VARCHAR AS INTEGER) END AS ad_id,
  CASE WHEN obj AND json_type(s, '$.timestamp') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(s, '$.timestamp'),
                '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
       THEN TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)
       WHEN obj AND json_type(s, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(json_extract(s, '$.timestamp')::VARCHAR AS BIGINT)
                BETWEEN -62135596800 AND 253402300799
       THEN to_timestamp(TRY_CAST(json_extract(s, '$.timestamp')::VARCHAR AS BIGINT)) END
    AS "timestamp",
  CASE WHEN obj AND json_type(s, '$.uuid') = 'VARCHAR' THEN json_extract_string(s, '$.uuid') END
    AS uuid
FROM j
