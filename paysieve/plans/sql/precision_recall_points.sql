WITH cases AS (FROM {{holdout_cases}} WHERE subject != 'calibrated')
SELECT
    subject AS model_name,
    row_number() OVER (PARTITION BY subject ORDER BY score DESC) AS point_no,
    score AS threshold,
    frauds_flagged / (frauds_flagged + legitimate_flagged) AS precision,
    coalesce(frauds_flagged / nullif(all_frauds, 0), 0) AS recall
FROM {{sweep_of_cases}}
UNION ALL
SELECT subject, 0, NULL, 1, 0 FROM {{holdout_models}} WHERE subject != 'calibrated'
