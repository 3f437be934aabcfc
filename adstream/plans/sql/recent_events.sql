-- View and click rows at or after the 48-hour cutoff.
WITH params AS (SELECT date_trunc('second', now() - INTERVAL 48 HOUR) AS cutoff)
SELECT 'view' AS kind, ad_id, "timestamp", uuid FROM ad_views, params WHERE "timestamp" >= cutoff
UNION ALL
SELECT 'click' AS kind, ad_id, "timestamp", uuid FROM ad_clicks, params WHERE "timestamp" >= cutoff
