-- Counts, rates and cost of `cases` for each row of `subjects` (subject, threshold).
SELECT
    *,
    tp + fp + fn + tn AS n_cases,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
    coalesce(fp / nullif(fp + tn, 0), 0) AS fpr,
    coalesce(fn / nullif(fn + tp, 0), 0) AS fnr,
    (25 * fp + 250 * fn)::DOUBLE AS total_cost,
    coalesce(total_cost / nullif(n_cases, 0), 0) AS cost_per_transaction
FROM (
    SELECT
        subjects.*,
        count(*) FILTER (score >= threshold AND is_fraud = 1) AS tp,
        count(*) FILTER (score >= threshold AND is_fraud = 0) AS fp,
        count(*) FILTER (score < threshold AND is_fraud = 1) AS fn,
        count(*) FILTER (score < threshold AND is_fraud = 0) AS tn,
        avg(pow(score - is_fraud, 2)) AS brier_score
    FROM subjects
    LEFT JOIN cases USING (subject)
    GROUP BY ALL
)
