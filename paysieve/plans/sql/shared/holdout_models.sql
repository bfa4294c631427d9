-- The models that have scores in holdout_scores, with the threshold at which they flag a case.
SELECT
    unnest(['logistic', 'forest', 'boosted_a', 'boosted_b', 'calibrated']) AS subject,
    unnest(range(5)) AS place,
    0.5::DOUBLE AS threshold
