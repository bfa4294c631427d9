WITH subjects AS (SELECT 'log' AS subject, 0.65::DOUBLE AS threshold),
cases AS (SELECT 'log' AS subject, risk_score AS score, is_fraud FROM {{labelled_cohort}})
SELECT
    (SELECT count(DISTINCT transaction_id) FROM audit_writes) AS n_audited,
    n_cases AS n_cohort, threshold, tp, fp, fn, tn, precision, recall, f1, fpr, fnr,
    pr_auc, roc_auc, brier_score, total_cost, cost_per_transaction
FROM {{metrics_of_cases}}
