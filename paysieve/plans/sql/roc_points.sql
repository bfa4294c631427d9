WITH cases AS (FROM {{holdout_cases}} WHERE subject != 'calibrated'),
corners AS (
    FROM {{sweep_of_cases}}
    WINDOW falling AS (PARTITION BY subject ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
        OR frauds IS DISTINCT FROM lead(frauds) OVER falling
        OR legitimate IS DISTINCT FROM lead(legitimate) OVER falling
)
SELECT
    subject AS model_name,
    row_number() OVER (PARTITION BY subject ORDER BY score DESC) AS point_no,
    score AS threshold,
    legitimate_flagged / nullif(all_legitimate, 0) AS fpr,
    frauds_flagged / nullif(all_frauds, 0) AS tpr
FROM corners
UNION ALL
SELECT subject, 0, NULL, 0, 0 FROM {{holdout_models}} WHERE subject != 'calibrated'
