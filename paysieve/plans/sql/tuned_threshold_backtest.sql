WITH dated AS (
    SELECT
        risk_score AS score,
        is_fraud,
        row_number() OVER (ORDER BY logged_at, write_id) > 7 * count(*) OVER () // 10 AS is_later
    FROM {{labelled_cohort}}
),
tuned AS (SELECT 'tuned' AS subject),
cases AS (SELECT * FROM tuned, dated WHERE NOT is_later),
policies AS (
    SELECT model_name AS policy_name, review_threshold, decline_threshold FROM {{advice_for_cases}}
    UNION ALL
    SELECT 'default', 0.30, 0.65
)
SELECT
    policies.*,
    count(*) FILTER (score < least(review_threshold, decline_threshold)) AS n_approve,
    count(*) FILTER (score >= review_threshold AND score < decline_threshold) AS n_review,
    count(*) FILTER (score >= decline_threshold) AS n_decline,
    count(*) FILTER (score >= review_threshold AND score < decline_threshold AND is_fraud = 1)
        AS frauds_reviewed,
    count(*) FILTER (score >= decline_threshold AND is_fraud = 0) AS fp,
    count(*) FILTER (score < decline_threshold AND is_fraud = 1) AS fn,
    (25 * fp + 250 * fn)::DOUBLE AS total_cost
FROM policies
LEFT JOIN dated ON is_later
GROUP BY policy_name, review_threshold, decline_threshold
