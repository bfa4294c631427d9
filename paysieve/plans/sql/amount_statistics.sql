SELECT
    count(*) AS n_rows,
    avg(amount) AS amount_mean,
    quantile_cont(amount, 0.25) AS amount_q1,
    quantile_cont(amount, 0.5) AS amount_median,
    quantile_cont(amount, 0.75) AS amount_q3,
    amount_q3 - amount_q1 AS amount_iqr
FROM {{split_payments}}
WHERE split_name = 'train'
