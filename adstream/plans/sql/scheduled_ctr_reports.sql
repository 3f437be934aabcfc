-- Both 48-hour reports at every half hour, over the messages that had arrived by then.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" AS arrived,
                  CASE WHEN json_valid(decode(value)) THEN decode(value) END AS s
           FROM event_messages),
j AS (SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS obj FROM m),
e AS (SELECT topic, CAST(arrived AS TIMESTAMPTZ) AS arrived,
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
FROM j),
t AS (SELECT unnest(generate_series(time_bucket(INTERVAL 30 MINUTE, min(arrived)),
                                    time_bucket(INTERVAL 30 MINUTE, max(arrived)) + INTERVAL 30 MINUTE,
                                    INTERVAL 30 MINUTE)) AS report_time FROM e),
c AS (SELECT report_time, ad_id, topic = 'view' AS is_view, count(*) AS n, count(DISTINCT uuid) AS users
      FROM t JOIN e ON arrived < report_time AND "timestamp" >= report_time - INTERVAL 48 HOUR
      GROUP BY ALL)
SELECT v.report_time, v.ad_id, v.n AS count_view, k.n AS count_click, coalesce(k.n / v.n, 0.0) AS "CTR",
       v.users AS count_unique_uuid_view, k.users AS count_unique_uuid_click,
       CASE WHEN v.users > 0 THEN coalesce(k.users / v.users, 0.0) ELSE 0.0 END AS "CTR_unique_uuid"
FROM c v LEFT JOIN c k ON k.report_time = v.report_time AND k.ad_id = v.ad_id AND NOT k.is_view
WHERE v.is_view
