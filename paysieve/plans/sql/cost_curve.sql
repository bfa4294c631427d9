WITH cases AS {{holdout_cases}},
subjects AS (
    SELECT subject, step_no::INT AS step_no, 0.01::DOUBLE + step_no * 0.01::DOUBLE AS threshold
    FROM {{holdout_models}}, range(99) AS steps (step_no)
)
SELECT
    subject AS model_name, step_no, round(threshold, 4) AS threshold, tp, fp, fn, tn,
    25 * fp::DOUBLE AS fp_loss,
    250 * fn::DOUBLE AS fn_loss,
    total_cost AS total_loss,
    cost_per_transaction,
    row_number() OVER (PARTITION BY subject ORDER BY total_cost, step_no) = 1 AS is_optimal
FROM {{confusion_of_cases}}
