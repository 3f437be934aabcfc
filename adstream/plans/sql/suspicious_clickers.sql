-- (user, ad, UTC hour) with at least 20 complete click rows.
SELECT uuid, ad_id, date_trunc('hour', timezone('UTC', "timestamp")) AS hour_start, count(*) AS clicks
FROM ad_clicks WHERE ad_id IS NOT NULL AND "timestamp" IS NOT NULL AND uuid IS NOT NULL
GROUP BY ALL HAVING count(*) >= 20
