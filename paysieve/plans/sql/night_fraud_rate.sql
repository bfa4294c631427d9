SELECT
    is_night,
    count(*) AS n_rows,
    count(*) FILTER (is_fraud = 1) AS n_frauds,
    100 * n_frauds / count(*) AS fraud_pct
FROM {{history_features}}
WHERE split_name = 'train'
GROUP BY is_night
