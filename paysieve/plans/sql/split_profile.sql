WITH placed AS (
    SELECT c.row_id, c.time_s, c.is_fraud, coalesce(s.split_name, 'unusable') AS part
    FROM card_transactions AS c
    LEFT JOIN {{time_split}} AS s USING (row_id)
)
SELECT
    split_name,
    count(row_id) AS n_rows,
    count(*) FILTER (is_fraud IN (0, 1)) AS n_labelled,
    count(*) FILTER (is_fraud = 1) AS n_frauds,
    100 * n_frauds / nullif(n_labelled, 0) AS fraud_pct,
    min(time_s) FILTER (isfinite(time_s)) AS first_time_s,
    max(time_s) FILTER (isfinite(time_s)) AS last_time_s
FROM unnest(['train', 'validation', 'test', 'unusable', 'all']) AS parts (split_name)
LEFT JOIN placed ON split_name IN (part, 'all')
GROUP BY split_name
