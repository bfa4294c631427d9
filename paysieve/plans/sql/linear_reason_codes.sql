WITH contributions AS (SELECT * FROM {{linear_contributions}}),
strongest AS (
    SELECT
        message_id,
        (row_number() OVER (PARTITION BY message_id ORDER BY contribution DESC, feature_no))::INT
            AS reason_no,
        feature,
        coalesce(description, 'Abnormal behavior on ' || feature) AS description,
        contribution
    FROM contributions
    WHERE contribution > 0
    QUALIFY reason_no <= 3
)
SELECT * FROM strongest
UNION ALL
SELECT
    message_id,
    list_position(['v14', 'v10', 'v4'], feature),
    feature,
    coalesce(description, 'Elevated deviation on ' || feature),
    abs(x)
FROM contributions
ANTI JOIN strongest USING (message_id)
WHERE feature IN ('v14', 'v10', 'v4')
