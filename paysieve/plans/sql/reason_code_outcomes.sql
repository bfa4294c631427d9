SELECT
    coalesce(top_reason, 'Normal profile') AS top_reason,
    count(*) AS n_alerts,
    count(is_fraud) AS n_labelled,
    count(*) FILTER (is_fraud = 1) AS n_frauds,
    n_frauds / nullif(n_labelled, 0) AS precision
FROM {{current_writes}}
LEFT JOIN {{latest_labels}} USING (transaction_id)
WHERE decision IN ('REVIEW', 'DECLINE')
GROUP BY 1
