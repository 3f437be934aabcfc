-- Per feed: landings, polls, duplicates, gaps, unreadable and empty polls.
WITH per AS (SELECT feed_id, poll_seq, count(*) AS landings, any_value(body) AS body,
                    min(fetched_at) AS f0, max(fetched_at) AS f1 FROM search_pages GROUP BY ALL),
j AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS s FROM per),
r AS (SELECT *, coalesce(json_type(s) = 'OBJECT' AND json_type(s, '$.data.ads') = 'ARRAY', false)
                 AS readable FROM j),
e AS (SELECT *, CASE WHEN readable THEN len(list_filter(json_extract(s, '$.data.ads[*]'),
                 lambda x: (CASE json_type(x, '$.type') WHEN 'VARCHAR' THEN json_extract_string(x, '$.type') WHEN 'NULL' THEN NULL ELSE json_extract(x, '$.type')::VARCHAR END) IS DISTINCT FROM 'banner')) > 0 END AS has_ad FROM r)
SELECT feed_id, sum(landings)::BIGINT AS pages_landed, count(*) AS polls,
       (sum(landings) - count(*))::BIGINT AS duplicate_landings, max(poll_seq) - count(*) AS missing_polls,
       count(*) FILTER (WHERE NOT readable) AS unreadable_polls,
       count(*) FILTER (WHERE readable AND NOT has_ad) AS empty_polls,
       min(f0) AS first_fetched, max(f1) AS last_fetched
FROM e GROUP BY feed_id
