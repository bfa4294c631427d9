SELECT
    log_date,
    count(DISTINCT write_id) AS n_writes,
    count(DISTINCT transaction_id) FILTER (log_date = first_date) AS n_inserted,
    count(DISTINCT transaction_id) FILTER (log_date > first_date) AS n_replaced,
    (sum(n_inserted) OVER (ORDER BY log_date))::BIGINT AS n_table_rows
FROM (
    SELECT
        *,
        logged_at::DATE AS log_date,
        min(logged_at::DATE) OVER (PARTITION BY transaction_id) AS first_date
    FROM audit_writes
)
GROUP BY log_date
