-- The confusion figures of `cases` per row of `subjects`, with average precision and ROC area.
SELECT confusion.*, coalesce(average_precision, 0) AS pr_auc, roc_auc
FROM {{confusion_of_cases}} AS confusion
LEFT JOIN (
    SELECT
        subject,
        sum(frauds / nullif(all_frauds, 0) * frauds_flagged / (frauds_flagged + legitimate_flagged))
            AS average_precision,
        sum(frauds * (all_legitimate - legitimate_flagged + legitimate / 2)
            / nullif(all_frauds * all_legitimate, 0)) AS roc_auc
    FROM {{sweep_of_cases}}
    GROUP BY subject
) USING (subject)
