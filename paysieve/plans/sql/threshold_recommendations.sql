WITH cases AS {{holdout_cases}}, tuned AS {{holdout_models}}
SELECT * FROM {{advice_for_cases}}
