, pairs AS (SELECT DISTINCT strptime(dt_folder, '%Y%m%d')::DATE AS dt, uid FROM ids WHERE valid AND uid IS NOT NULL),
first AS (SELECT uid, min(dt) AS cohort_dt FROM pairs GROUP BY uid),
gaps AS (SELECT f.cohort_dt, date_diff('day', f.cohort_dt, p.dt) AS gap FROM pairs p JOIN first f USING (uid))
SELECT cohort_dt,
       count(*) FILTER (WHERE gap = 0) AS cohort_users,
       count(*) FILTER (WHERE gap = 1) AS d1_users,
       count(*) FILTER (WHERE gap = 7) AS d7_users,
       (count(*) FILTER (WHERE gap = 1)) / (count(*) FILTER (WHERE gap = 0)) AS d1_rate,
       (count(*) FILTER (WHERE gap = 7)) / (count(*) FILTER (WHERE gap = 0)) AS d7_rate
FROM gaps GROUP BY cohort_dt
