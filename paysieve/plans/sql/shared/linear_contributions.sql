-- Every feature's contribution under the first fold of the linear release.
SELECT
    message_id, feature_no, feature, description, x,
    weights[feature_no + 1] * (x - avg(x) OVER (PARTITION BY feature_no)) / spreads[feature_no + 1]
        AS contribution
FROM (
    SELECT message_id, unnest(range(46)) AS feature_no, unnest(features) AS x
    FROM {{request_features}}
)
JOIN feature_catalog USING (feature_no)
JOIN model_folds ON model_version = 'linear_r3' AND fold_no = 0
