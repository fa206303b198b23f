, l AS (SELECT uid, count(*) AS n FROM ids WHERE valid GROUP BY uid),
r AS (
  SELECT user_pseudo_id AS uid, count(*) AS user_rows,
         count(*) FILTER (WHERE is_paid_user) AS paid_true,
         count(*) FILTER (WHERE NOT is_paid_user) AS paid_false,
         count(*) FILTER (WHERE is_paid_user IS NULL) AS paid_null
  FROM app_users GROUP BY 1
)
SELECT coalesce(l.uid, r.uid) AS user_pseudo_id, coalesce(l.n, 0) AS event_lines_n,
       coalesce(r.user_rows, 0) AS user_rows, coalesce(r.paid_true, 0) AS paid_true,
       coalesce(r.paid_false, 0) AS paid_false, coalesce(r.paid_null, 0) AS paid_null
FROM l FULL OUTER JOIN r ON l.uid IS NOT DISTINCT FROM r.uid
