-- Distinct messages whose payload time lags the broker time by more than 10 minutes.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
                  "timestamp" AS broker_time, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS s
           FROM event_messages),
j AS (SELECT *, coalesce(json_type(s) = 'OBJECT', false) AS obj FROM m),
d AS (SELECT topic, "partition", "offset", broker_time,
  CASE WHEN obj AND json_type(s, '$.timestamp') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(s, '$.timestamp'),
                '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
       THEN TRY_CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)
       WHEN obj AND json_type(s, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            AND TRY_CAST(json_extract(s, '$.timestamp')::VARCHAR AS BIGINT)
                BETWEEN -62135596800 AND 253402300799
       THEN to_timestamp(TRY_CAST(json_extract(s, '$.timestamp')::VARCHAR AS BIGINT)) END
    AS event_time
  FROM j)
SELECT topic, "partition", "offset", event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM d
WHERE event_time IS NOT NULL AND (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 > 600
