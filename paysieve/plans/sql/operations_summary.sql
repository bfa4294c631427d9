WITH details AS (
    SELECT
        coalesce(quantile_cont(latency_ms, 0.5) FILTER (isfinite(latency_ms)), 0) AS latency_p50_ms,
        coalesce(quantile_cont(latency_ms, 0.95) FILTER (isfinite(latency_ms)), 0)
            AS latency_p95_ms,
        coalesce(list_reverse(list(transaction_id ORDER BY logged_at DESC, write_id DESC)[:10]), [])
            AS latest_ids
    FROM {{current_writes}}
)
SELECT total_transactions, approval_rate, review_rate, decline_rate, average_risk_score, details.*
FROM {{service_metrics}}, details
