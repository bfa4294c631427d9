WITH feed AS (
    SELECT
        row_id,
        if(isfinite(amount), amount, NULL) AS amount,
        if(isfinite(v4), v4, NULL) AS v4,
        if(isfinite(v10), v10, NULL) AS v10,
        if(isfinite(v14), v14, NULL) AS v14
    FROM card_transactions
)
SELECT
    row_id,
    ln(1 + if(amount < 0, 0, amount)) AS log_amount,
    if(amount = 0, 1, 0) AS is_zero_amount,
    if(amount > 0 AND amount < 2, 1, 0) AS is_micro_amount,
    if(amount > 0 AND amount % 10 = 0, 1, 0) AS is_round_amount,
    amount / greatest(amount_median, 0.0001) AS amount_to_median_ratio,
    amount / greatest(amount_mean, 0.0001) AS amount_to_mean_ratio,
    (amount - amount_median) / amount_iqr AS amount_robust_scaled,
    12::DOUBLE AS hour_of_day,
    0::DOUBLE AS hour_sin,
    -1::DOUBLE AS hour_cos,
    0 AS is_night,
    sqrt(v4 * v4 + v10 * v10 + v14 * v14) AS v_vector_norm,
    v14 * v10 AS v14_v10_prod,
    v4 - v14 AS v4_v14_diff
FROM feed
JOIN model_releases ON model_version = 'linear_r3'
