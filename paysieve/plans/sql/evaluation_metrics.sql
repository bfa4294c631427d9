WITH cases AS {{holdout_cases}}, subjects AS {{holdout_models}}
SELECT
    subject AS model_name, threshold, tp, fp, fn, tn, precision, recall, f1, fpr, fnr,
    pr_auc, roc_auc, brier_score, total_cost, cost_per_transaction
FROM {{metrics_of_cases}}
