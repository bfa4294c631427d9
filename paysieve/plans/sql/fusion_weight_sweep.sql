WITH subjects AS (SELECT unnest(range(0, 101, 10))::INT AS subject, 0.65::DOUBLE AS threshold),
cases AS (
    SELECT
        subject,
        printf('%.9f', least(1, greatest(
            0, (1 - subject / 100) * supervised_prob + subject / 100 * anomaly_score
        )))::DOUBLE AS score,
        is_fraud
    FROM subjects, {{replayable_writes}}
    WHERE is_fraud IS NOT NULL
)
SELECT subject AS anomaly_pct, n_cases, pr_auc, roc_auc, fp, fn, total_cost
FROM {{metrics_of_cases}}
