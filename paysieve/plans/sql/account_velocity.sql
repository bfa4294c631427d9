WITH counted AS (
    SELECT
        a.row_id,
        count(*) FILTER (b.time_s >= a.time_s - 3600 AND b.time_s < a.time_s) AS n_1h,
        count(*) FILTER (b.time_s >= a.time_s - 21600 AND b.time_s < a.time_s) AS n_6h,
        count(*) FILTER (b.time_s >= a.time_s - 86400 AND b.time_s < a.time_s) AS n_24h
    FROM card_transactions AS a
    JOIN card_transactions AS b USING (account_id)
    WHERE isfinite(a.time_s) AND isfinite(b.time_s)
    GROUP BY a.row_id
)
SELECT row_id, account_id, n_1h, n_6h, n_24h
FROM card_transactions
LEFT JOIN counted USING (row_id)
