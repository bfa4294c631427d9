SELECT
    transaction_id,
    risk_score,
    is_fraud AS ground_truth_label,
    reported_at,
    if((risk_score >= 0.65) = (is_fraud = 1), 't', 'f') || if(risk_score >= 0.65, 'p', 'n')
        AS outcome
FROM {{labelled_cohort}}
