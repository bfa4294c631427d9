-- Recommended thresholds for `cases`. printf rounds the exact binary value, halves to even.
SELECT * REPLACE (
    if(
        review_threshold < decline_threshold,
        review_threshold,
        greatest(0.05, printf('%.2f', decline_threshold / 2)::DOUBLE)
    ) AS review_threshold
)
FROM (
    SELECT
        model_name,
        first(threshold ORDER BY total_cost, threshold) AS cost_optimal_threshold,
        min(total_cost) AS cost_optimal_total_loss,
        first(threshold ORDER BY printf('%.4f', f1) DESC, threshold) AS f1_optimal_threshold,
        max(printf('%.4f', f1)::DOUBLE) AS f1_optimal_score,
        coalesce(max(threshold) FILTER (printf('%.4f', recall)::DOUBLE >= 0.90), 0.20)
            AS review_threshold,
        coalesce(min(threshold) FILTER (printf('%.4f', precision)::DOUBLE >= 0.85), 0.65)
            AS decline_threshold
    FROM {{rates_of_cases}}
    GROUP BY model_name
)
