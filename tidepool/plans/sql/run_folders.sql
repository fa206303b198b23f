SELECT run_id, strftime(logical_date, '%Y%m%d') AS folder FROM run_requests
