WITH logged AS {{current_writes}},
compared AS (SELECT 'amount' AS series, 'log' AS period),
earlier AS (SELECT series, amount AS x FROM compared, card_transactions WHERE isfinite(amount)),
later AS (SELECT series, period, amount AS x FROM compared, logged WHERE isfinite(amount))
SELECT series AS feature, * EXCLUDE (series, period)
FROM {{drift_of_samples}}
WHERE (SELECT count(*) FROM logged) >= 5
