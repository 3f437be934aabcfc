-- Connected components of ads linked by at least 3 common same-day viewers.
WITH RECURSIVE u AS (
  SELECT DISTINCT uuid, CAST(timezone('UTC', "timestamp") AS DATE) AS d, ad_id FROM ad_views
  WHERE ad_id IS NOT NULL AND "timestamp" IS NOT NULL AND uuid IS NOT NULL),
p AS (SELECT a.ad_id AS ad_a, b.ad_id AS ad_b FROM u a JOIN u b
        ON a.uuid = b.uuid AND a.d = b.d AND a.ad_id < b.ad_id
      GROUP BY 1, 2 HAVING count(DISTINCT a.uuid) >= 3),
e AS (SELECT ad_a AS a, ad_b AS b FROM p UNION SELECT ad_b, ad_a FROM p),
reach(v, c) AS (SELECT a, a FROM e UNION SELECT e.b, reach.c FROM reach JOIN e ON e.a = reach.v),
comp AS (SELECT v AS ad_id, min(c) AS component_id FROM reach GROUP BY v)
SELECT ad_id, CAST(component_id AS INTEGER) AS component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp
