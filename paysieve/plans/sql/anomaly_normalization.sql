WITH bounds AS (
    SELECT quantile_cont(anomaly_raw, 0.005) AS low, quantile_cont(anomaly_raw, 0.995) AS high
    FROM holdout_scores
    WHERE is_fraud = 0 AND isfinite(anomaly_raw)
)
SELECT
    case_id,
    CASE
        WHEN isfinite(anomaly_raw) AND high IS NOT NULL
        THEN least(1, greatest(0, (high - anomaly_raw) / (high - low + 0.000001)))
    END AS anomaly_score
FROM holdout_scores, bounds
