-- The payments that a model can learn from.
SELECT *
FROM card_transactions
WHERE is_fraud IN (0, 1) AND isfinite(COLUMNS('^(time_s|v[0-9]+|amount)$'))
