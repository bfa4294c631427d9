SELECT
    (row_number() OVER (ORDER BY logged_at DESC, write_id DESC))::INT AS recency,
    transaction_id, amount, risk_score, decision, latency_ms, top_reason
FROM {{current_writes}}
QUALIFY recency <= 15
