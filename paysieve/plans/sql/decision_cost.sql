WITH subjects AS (SELECT unnest(['decline', 'alert']) AS subject, unnest([2, 1]) AS threshold),
cases AS (
    SELECT
        unnest(['decline', 'alert']) AS subject,
        CASE decision WHEN 'DECLINE' THEN 2 WHEN 'REVIEW' THEN 1 ELSE 0 END AS score,
        is_fraud
    FROM {{current_writes}}
    JOIN {{latest_labels}} USING (transaction_id)
)
SELECT
    subject AS flag_rule, tp, fp, fn, tn,
    25 * fp::DOUBLE AS fp_loss,
    250 * fn::DOUBLE AS fn_loss,
    total_cost AS total_loss,
    cost_per_transaction
FROM {{confusion_of_cases}}
