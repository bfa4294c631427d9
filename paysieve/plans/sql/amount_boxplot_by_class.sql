WITH amounts AS (
    SELECT is_fraud, ln(1 + amount_to_median_ratio) AS x
    FROM {{history_features}}
    WHERE split_name = 'train' AND amount_to_median_ratio > -1
),
boxes AS (
    SELECT
        is_fraud,
        quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS q2,
        quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence,
        q3 + 1.5 * (q3 - q1) AS high_fence
    FROM amounts
    GROUP BY is_fraud
)
SELECT
    is_fraud,
    count(*) AS n_rows,
    least(q1, min(x) FILTER (x >= low_fence)) AS whisker_low,
    q1,
    q2,
    q3,
    greatest(q3, max(x) FILTER (x <= high_fence)) AS whisker_high,
    count(*) FILTER (x < low_fence OR x > high_fence) AS n_outliers
FROM amounts
JOIN boxes USING (is_fraud)
GROUP BY is_fraud, q1, q2, q3
