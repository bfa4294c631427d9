WITH subjects AS (SELECT 'detector' AS subject, 0.5 AS threshold),
cases AS (
    SELECT 'detector' AS subject, anomaly_score AS score, is_fraud
    FROM holdout_scores
    JOIN {{anomaly_normalization}} USING (case_id)
    WHERE is_fraud IN (0, 1) AND anomaly_score IS NOT NULL
)
SELECT n_cases, tp + fn AS n_frauds, roc_auc, pr_auc
FROM {{metrics_of_cases}}
