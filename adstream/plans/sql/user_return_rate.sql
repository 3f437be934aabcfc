-- Per first-active-day cohort: users, returns the next day and within seven days.
WITH d AS (SELECT DISTINCT uuid, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM (
             SELECT uuid, "timestamp" FROM ad_views UNION ALL SELECT uuid, "timestamp" FROM ad_clicks)
           WHERE uuid IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT uuid, min(d) AS cohort_date FROM d GROUP BY uuid),
u AS (SELECT c.uuid, c.cohort_date,
             bool_or(d.d = c.cohort_date + 1) AS next_day,
             bool_or(d.d BETWEEN c.cohort_date + 1 AND c.cohort_date + 7) AS week
      FROM c JOIN d USING (uuid) GROUP BY c.uuid, c.cohort_date)
SELECT cohort_date, count(*) AS users, count(*) FILTER (WHERE next_day) AS returned_next_day,
       count(*) FILTER (WHERE week) AS returned_7d
FROM u GROUP BY cohort_date
