-- The audited transactions that have a label and a valid risk score.
SELECT *
FROM {{current_writes}}
JOIN {{latest_labels}} USING (transaction_id)
WHERE isfinite(risk_score) AND risk_score BETWEEN 0 AND 1
