-- Lower-cased user tokens seen in two or more spellings, with their rows per table.
WITH t AS (SELECT 'view' AS kind, uuid FROM ad_views UNION ALL SELECT 'click', uuid FROM ad_clicks)
SELECT lower(uuid) AS uuid_lower, count(DISTINCT uuid) AS variants,
       count(*) FILTER (WHERE kind = 'view') AS view_rows,
       count(*) FILTER (WHERE kind = 'click') AS click_rows
FROM t WHERE uuid IS NOT NULL GROUP BY 1 HAVING count(DISTINCT uuid) >= 2
