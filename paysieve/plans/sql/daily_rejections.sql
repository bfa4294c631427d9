SELECT
    sent_at::DATE AS sent_date,
    failed_field,
    count(*) AS n_rejected,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY sent_date) AS share_pct
FROM {{checked_messages}}
GROUP BY sent_date, failed_field
QUALIFY failed_field IS NOT NULL
