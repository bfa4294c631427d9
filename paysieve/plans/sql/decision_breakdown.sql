SELECT decision, count(*) AS n_transactions, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {{current_writes}}
WHERE decision IS NOT NULL
GROUP BY decision
