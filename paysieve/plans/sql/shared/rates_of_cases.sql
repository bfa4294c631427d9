-- The figures of `cases` at 197 thresholds, for each subject in `tuned`.
WITH subjects AS (
    SELECT subject, step_no::INT AS step_no, 0.01::DOUBLE + step_no * 0.005::DOUBLE AS threshold
    FROM tuned, range(197) AS steps (step_no)
)
SELECT
    subject AS model_name, step_no, round(threshold, 4) AS threshold,
    precision, recall, f1, fpr, fnr, total_cost, tp, fp, fn, tn
FROM {{confusion_of_cases}}
