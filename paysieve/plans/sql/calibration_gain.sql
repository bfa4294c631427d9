SELECT
    count(*) AS n_cases,
    avg(pow(p_boosted_a - is_fraud, 2)) AS brier_uncalibrated,
    avg(pow(p_calibrated - is_fraud, 2)) AS brier_calibrated,
    100 * (brier_uncalibrated - brier_calibrated) / nullif(brier_uncalibrated, 0) AS improvement_pct
FROM holdout_scores
WHERE is_fraud IN (0, 1)
    AND isfinite(p_boosted_a) AND p_boosted_a BETWEEN 0 AND 1
    AND isfinite(p_calibrated) AND p_calibrated BETWEEN 0 AND 1
