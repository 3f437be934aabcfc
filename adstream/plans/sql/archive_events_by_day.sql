-- Every row of both tables with its kind and UTC event date.
SELECT 'view' AS kind, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, ad_id, "timestamp", uuid
FROM ad_views
UNION ALL
SELECT 'click', CAST(timezone('UTC', "timestamp") AS DATE), ad_id, "timestamp", uuid FROM ad_clicks
