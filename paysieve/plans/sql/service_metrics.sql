SELECT
    count(*) AS total_transactions,
    count(*) FILTER (decision = 'APPROVE') AS n_approve,
    count(*) FILTER (decision = 'REVIEW') AS n_review,
    count(*) FILTER (decision = 'DECLINE') AS n_decline,
    coalesce(100 * n_approve / nullif(count(*), 0), 100) AS approval_rate,
    coalesce(100 * n_review / nullif(count(*), 0), 0) AS review_rate,
    coalesce(100 * n_decline / nullif(count(*), 0), 0) AS decline_rate,
    coalesce(avg(risk_score) FILTER (isfinite(risk_score)), 0) AS average_risk_score,
    coalesce(avg(latency_ms) FILTER (isfinite(latency_ms)), 0) AS average_latency_ms
FROM {{current_writes}}
