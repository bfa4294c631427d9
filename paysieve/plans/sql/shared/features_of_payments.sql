-- The derived features of `payments`, which has the raw inputs and the three amount figures.
SELECT
    *,
    ln(1 + greatest(amount, 0)) AS log_amount,
    (amount = 0)::INT AS is_zero_amount,
    (amount > 0 AND amount < 2)::INT AS is_micro_amount,
    (amount > 0 AND amount % 10 = 0)::INT AS is_round_amount,
    amount / greatest(amount_median, 0.0001) AS amount_to_median_ratio,
    amount / greatest(amount_mean, 0.0001) AS amount_to_mean_ratio,
    (amount - amount_median) / if(amount_iqr = 0, 1, amount_iqr) AS amount_robust_scaled,
    (time_s / 3600 % 24 + if(time_s < 0, 24, 0)) % 24 AS hour_of_day,
    sin(2 * pi() * hour_of_day / 24) AS hour_sin,
    cos(2 * pi() * hour_of_day / 24) AS hour_cos,
    (hour_of_day < 6)::INT AS is_night,
    sqrt(list_dot_product(components, components)) AS v_vector_norm,
    v14 * v10 AS v14_v10_prod,
    v12 * v17 AS v12_v17_prod,
    v4 + v11 AS v4_v11_sum,
    v4 - v14 AS v4_v14_diff,
    [time_s] || components || [
        amount, log_amount, is_zero_amount, is_micro_amount, is_round_amount,
        amount_to_median_ratio, amount_to_mean_ratio, amount_robust_scaled,
        hour_of_day, hour_sin, hour_cos, is_night,
        v_vector_norm, v14_v10_prod, v12_v17_prod, v4_v11_sum, v4_v14_diff
    ] AS features
FROM (SELECT *, list_value(*COLUMNS('^v[0-9]+$')) AS components FROM payments)
