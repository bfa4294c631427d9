-- The audited transactions whose risk can be fused again, with their label if they have one.
SELECT supervised_prob, if(isfinite(anomaly_score), anomaly_score, 0) AS anomaly_score, is_fraud
FROM {{current_writes}}
LEFT JOIN {{latest_labels}} USING (transaction_id)
WHERE isfinite(supervised_prob)
