-- The 48-hour CTR report decoded straight from distinct landed messages.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS s
           FROM event_messages WHERE topic IN ('view', 'click')),
j AS (SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS obj FROM m),
e AS (SELECT topic,
  CASE WHEN obj AND json_type(s, '$.ad_id') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(s, '$.ad_id')::VARCHAR AS INTEGER) END AS ad_id,
  CASE WHEN obj AND json_type(s, '$.timestamp') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(s, '$.timestamp'),
                '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
       THEN TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)
       WHEN obj AND json_type(s, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(json_extract(s, '$.timestamp')::VARCHAR AS BIGINT)
                BETWEEN -62135596800 AND 253402300799
       THEN to_timestamp(TRY_CAST(json_extract(s, '$.timestamp')::VARCHAR AS BIGINT)) END AS ts
  FROM j),
k AS (SELECT * FROM e WHERE ts >= date_trunc('second', now() - INTERVAL 48 HOUR)),
v AS (SELECT ad_id, count(*) AS count_view FROM k WHERE topic = 'view' GROUP BY ad_id),
c AS (SELECT ad_id, count(*) AS count_click FROM k WHERE topic = 'click' AND ad_id IS NOT NULL
      GROUP BY ad_id)
SELECT v.ad_id, v.count_view, c.count_click,
       coalesce(c.count_click::DOUBLE / v.count_view, 0.0) AS "CTR"
FROM v LEFT JOIN c ON v.ad_id = c.ad_id
ORDER BY "CTR" DESC, v.ad_id ASC NULLS LAST
