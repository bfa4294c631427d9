-- The labelled, validly scored cases of each model, which is their `subject`.
SELECT case_id, replace(score_column, 'p_', '') AS subject, score, is_fraud
FROM holdout_scores
UNPIVOT (score FOR score_column IN (p_logistic, p_forest, p_boosted_a, p_boosted_b, p_calibrated))
WHERE is_fraud IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
