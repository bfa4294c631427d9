SELECT
    subject AS model_name,
    len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE < score])::INT AS bin_no,
    count(*) AS n_cases,
    avg(score) AS mean_probability,
    avg(is_fraud) AS fraud_share
FROM {{holdout_cases}}
GROUP BY model_name, bin_no
