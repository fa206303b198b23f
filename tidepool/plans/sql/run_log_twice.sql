SELECT run_id, logical_date, state FROM run_requests
UNION ALL
SELECT run_id, logical_date, state FROM run_requests
