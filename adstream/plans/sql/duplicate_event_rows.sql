-- Groups of exactly equal rows (NULLs equal) with two or more copies, per table.
SELECT kind, ad_id, "timestamp", uuid, count(*) AS copies FROM (
  SELECT 'view' AS kind, ad_id, "timestamp", uuid FROM ad_views
  UNION ALL SELECT 'click', ad_id, "timestamp", uuid FROM ad_clicks)
GROUP BY ALL HAVING count(*) >= 2
