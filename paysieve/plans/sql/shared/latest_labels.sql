-- The last conclusive report on every transaction.
SELECT transaction_id, ground_truth_label AS is_fraud, reported_at
FROM label_feedback
WHERE ground_truth_label IN (0, 1)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY reported_at DESC, feedback_id DESC
) = 1
