WITH decided AS (
    SELECT
        message_id,
        transaction_id,
        max(decision) FILTER (model_version = 'linear_r3') AS live_decision,
        max(decision) FILTER (model_version = 'boosted_r4') AS shadow_decision
    FROM {{scored_requests}}
    GROUP BY message_id, transaction_id
),
pairs AS (
    SELECT *
    FROM unnest(['APPROVE', 'REVIEW', 'DECLINE']) AS live (live_decision),
        unnest(['APPROVE', 'REVIEW', 'DECLINE']) AS shadow (shadow_decision)
)
SELECT
    live_decision,
    shadow_decision,
    count(message_id) AS n_messages,
    count(*) FILTER (is_fraud = 1) AS n_frauds,
    count(*) FILTER (is_fraud = 0) AS n_legitimate
FROM pairs
LEFT JOIN decided USING (live_decision, shadow_decision)
LEFT JOIN {{latest_labels}} USING (transaction_id)
GROUP BY live_decision, shadow_decision
