SELECT
    if(decision IN ('APPROVE', 'REVIEW', 'DECLINE'), decision, 'OTHER') AS decision,
    count(*) AS n_transactions,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    coalesce(avg(risk_score) FILTER (isfinite(risk_score)), 0) AS average_risk_score,
    coalesce(avg(latency_ms) FILTER (isfinite(latency_ms)), 0) AS average_latency_ms
FROM {{current_writes}}
GROUP BY 1
