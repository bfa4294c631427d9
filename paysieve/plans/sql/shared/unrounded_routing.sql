-- The routed cases before their scores are rounded for display.
SELECT
    case_id,
    least(1, 0.8 * p_calibrated + 0.2 * coalesce(n.anomaly_score, 0)) AS risk_score,
    CASE WHEN risk_score >= 0.65 THEN 'DECLINE' WHEN risk_score >= 0.30 THEN 'REVIEW'
        ELSE 'APPROVE' END AS decision,
    p_calibrated AS supervised_probability,
    coalesce(n.anomaly_score, 0) AS anomaly_score,
    0.30::DOUBLE AS review_threshold,
    0.65::DOUBLE AS decline_threshold
FROM holdout_scores
JOIN {{anomaly_normalization}} AS n USING (case_id)
WHERE isfinite(p_calibrated) AND p_calibrated BETWEEN 0 AND 1
