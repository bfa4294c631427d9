WITH settings AS (
    SELECT
        scenario,
        if(isfinite(review_threshold), review_threshold, 0.30) AS review_from,
        if(isfinite(decline_threshold), decline_threshold, 0.65) AS decline_from,
        if(isfinite(supervised_weight), supervised_weight, 0.8) AS on_model,
        if(isfinite(anomaly_weight), anomaly_weight, 0.2) AS on_anomaly,
        if(on_model + on_anomaly > 0, on_model + on_anomaly, 1) AS weight_sum,
        if(isfinite(fp_cost), fp_cost, 25) AS per_alarm,
        if(isfinite(fn_cost), fn_cost, 250) AS per_miss
    FROM policy_scenarios
),
decided AS (
    SELECT
        scenario,
        is_fraud,
        least(1, greatest(
            0, on_model / weight_sum * supervised_prob + on_anomaly / weight_sum * anomaly_score
        )) AS risk,
        CASE WHEN risk >= decline_from THEN 'DECLINE' WHEN risk >= review_from THEN 'REVIEW'
            ELSE 'APPROVE' END AS decision
    FROM settings, {{replayable_writes}}
)
SELECT
    scenario,
    count(*) FILTER (decision = 'APPROVE') AS n_approve,
    count(*) FILTER (decision = 'REVIEW') AS n_review,
    count(*) FILTER (decision = 'DECLINE') AS n_decline,
    count(*) FILTER (decision = 'DECLINE' AND is_fraud = 0) AS fp,
    count(*) FILTER (decision != 'DECLINE' AND is_fraud = 1) AS fn,
    per_alarm * fp + per_miss * fn AS total_cost
FROM settings
LEFT JOIN decided USING (scenario)
GROUP BY scenario, per_alarm, per_miss
