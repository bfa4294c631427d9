SELECT
    account_id,
    window_hours,
    time_bucket(to_hours(window_hours), sent_at) AS window_start,
    count(*) AS n_requests
FROM {{valid_requests}}, unnest([1, 6, 24]) AS lengths (window_hours)
WHERE account_id IS NOT NULL
GROUP BY ALL
