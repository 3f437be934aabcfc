-- Distinct listing messages whose value is missing or not a JSON array.
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value,
                  CASE WHEN json_valid(decode(value)) THEN decode(value) END AS s
           FROM listing_messages)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'no_value' ELSE 'not_json_array' END AS reason
FROM m WHERE value IS NULL OR coalesce(json_type(s) <> 'ARRAY', true)
