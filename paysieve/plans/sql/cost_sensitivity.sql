SELECT
    fp_cost::INT AS fp_cost, fn_cost::INT AS fn_cost, threshold, fp, fn,
    (fp_cost * fp + fn_cost * fn)::DOUBLE AS total_loss
FROM {{cost_curve}}, range(5, 201, 5) AS alarms (fp_cost), range(50, 2001, 25) AS misses (fn_cost)
WHERE model_name = 'calibrated'
QUALIFY row_number() OVER (
    PARTITION BY fp_cost, fn_cost ORDER BY fp_cost * fp + fn_cost * fn, threshold
) = 1
