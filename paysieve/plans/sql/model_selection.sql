WITH subjects AS (FROM {{holdout_models}} WHERE subject != 'calibrated'),
cases AS (
    FROM {{holdout_cases}}
    WHERE subject != 'calibrated'
    QUALIFY count(*) OVER (PARTITION BY case_id) = 4
)
SELECT
    subject AS model_name,
    (row_number() OVER (ORDER BY printf('%.4f', pr_auc) DESC, place))::INT AS model_rank,
    model_rank = 1 AS selected,
    n_cases, pr_auc, roc_auc, recall, precision, f1, total_cost
FROM {{metrics_of_cases}}
