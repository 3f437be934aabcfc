-- Data-quality problem counts per table and issue, as of now.
WITH t AS (SELECT 'ad_views' AS table_name, * FROM ad_views
           UNION ALL SELECT 'ad_clicks', * FROM ad_clicks),
per_row AS (
  SELECT table_name,
         count(*) FILTER (WHERE ad_id IS NULL) AS null_ad_id,
         count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
         count(*) FILTER (WHERE uuid IS NULL) AS null_uuid,
         count(*) FILTER (WHERE "timestamp" > now()) AS future_timestamp,
         count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2000-01-01 00:00:00+00') AS before_2000,
         count(*) FILTER (WHERE regexp_matches(uuid, '[A-Z]')) AS uppercase_uuid,
         count(*) AS n
  FROM t GROUP BY table_name),
dist AS (SELECT table_name, count(*) AS d
         FROM (SELECT DISTINCT table_name, ad_id, "timestamp", uuid FROM t) GROUP BY table_name)
SELECT table_name, issue, "rows" FROM (
  SELECT p.table_name, 'null_ad_id' AS issue, null_ad_id AS "rows" FROM per_row p
  UNION ALL SELECT table_name, 'null_timestamp', null_timestamp FROM per_row
  UNION ALL SELECT table_name, 'null_uuid', null_uuid FROM per_row
  UNION ALL SELECT table_name, 'future_timestamp', future_timestamp FROM per_row
  UNION ALL SELECT table_name, 'before_2000', before_2000 FROM per_row
  UNION ALL SELECT table_name, 'uppercase_uuid', uppercase_uuid FROM per_row
  UNION ALL SELECT p.table_name, 'duplicate_rows', n - d FROM per_row p JOIN dist USING (table_name))
