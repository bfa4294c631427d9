WITH cases AS (
    SELECT
        {week_start: date_trunc('week', logged_at)::DATE, model_version: known_version} AS subject,
        risk_score AS score,
        is_fraud
    FROM {{labelled_cohort}}
),
subjects AS (SELECT DISTINCT subject, 0.65::DOUBLE AS threshold FROM cases)
SELECT
    subject.week_start, subject.model_version, n_cases AS n_cohort, tp, fp, fn, tn,
    precision, recall, pr_auc, roc_auc, brier_score, total_cost
FROM {{metrics_of_cases}}
