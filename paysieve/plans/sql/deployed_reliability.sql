SELECT
    known_version AS model_version,
    len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE < supervised_prob])::INT AS bin_no,
    count(*) AS n_cases,
    avg(supervised_prob) AS mean_probability,
    avg(is_fraud) AS fraud_share
FROM {{current_writes}}
JOIN {{latest_labels}} USING (transaction_id)
WHERE isfinite(supervised_prob) AND supervised_prob BETWEEN 0 AND 1
GROUP BY known_version, bin_no
