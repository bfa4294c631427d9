-- Class counts at and above each distinct score of `cases` (subject, score, is_fraud).
SELECT
    subject,
    score,
    sum(is_fraud) AS frauds,
    sum(1 - is_fraud) AS legitimate,
    sum(sum(is_fraud)) OVER falling AS frauds_flagged,
    sum(sum(1 - is_fraud)) OVER falling AS legitimate_flagged,
    sum(sum(is_fraud)) OVER (PARTITION BY subject) AS all_frauds,
    sum(sum(1 - is_fraud)) OVER (PARTITION BY subject) AS all_legitimate
FROM cases
GROUP BY subject, score
WINDOW falling AS (PARTITION BY subject ORDER BY score DESC)
