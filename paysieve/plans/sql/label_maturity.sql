WITH audited AS (FROM {{current_writes}} WHERE isfinite(risk_score) AND risk_score BETWEEN 0 AND 1),
subjects AS (SELECT unnest([30, 45, 60, 75, 90]) AS subject, 0.65::DOUBLE AS threshold),
cases AS (
    SELECT subject, risk_score AS score, ground_truth_label AS is_fraud
    FROM audited
    JOIN label_feedback USING (transaction_id)
    JOIN subjects ON reported_at <= logged_at + to_hours(24 * subject)
    WHERE ground_truth_label IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY subject, transaction_id ORDER BY reported_at DESC, feedback_id DESC
    ) = 1
)
SELECT
    subject AS wait_days,
    (SELECT count(*) FROM audited) AS n_audited,
    n_cases AS n_labelled,
    tp + fn AS n_frauds,
    precision,
    recall
FROM {{confusion_of_cases}}
