-- Probability, anomaly score, risk and decision of every valid request under every release.
WITH RECURSIVE inputs AS MATERIALIZED (SELECT * FROM {{release_inputs}}),
cells AS MATERIALIZED (
    SELECT message_id, model_version, unnest(range(46)) AS feature_no, unnest(features) AS x
    FROM inputs
),
nodes AS MATERIALIZED (
    SELECT
        tree_key, model_version, tree_kind, fold_no,
        generate_subscripts(split_feature, 1) - 1 AS node,
        unnest(split_feature) AS feature_no,
        unnest(split_at) AS cut,
        unnest(left_node) AS if_below,
        unnest(right_node) AS if_above,
        unnest(leaf_value) AS output
    FROM model_trees
),
visits AS (
    SELECT message_id, tree_key, 0 AS node FROM inputs JOIN model_trees USING (model_version)
    UNION ALL
    SELECT message_id, tree_key, if(x <= cut, if_below, if_above)
    FROM visits
    JOIN nodes USING (tree_key, node)
    JOIN cells USING (message_id, model_version, feature_no)
),
ensembles AS MATERIALIZED (
    SELECT message_id, model_version, tree_kind, fold_no, sum(output) AS total, avg(output) AS mean
    FROM visits
    JOIN nodes USING (tree_key, node)
    WHERE feature_no = -1
    GROUP BY ALL
),
margins AS (
    SELECT
        message_id, model_version, fold_no, knot_margins AS xs, knot_probs AS ys,
        intercept + coalesce(total, 0) + coalesce(list_sum([
            weights[i] * (features[i] - centers[i]) / spreads[i]
            FOR i IN range(1, len(weights) + 1)
        ]), 0) AS margin
    FROM inputs
    JOIN model_folds USING (model_version)
    LEFT JOIN (FROM ensembles WHERE tree_kind = 'classifier')
        USING (message_id, model_version, fold_no)
),
probabilities AS (
    SELECT
        message_id,
        model_version,
        arg_min(margin, fold_no) AS first_margin,
        avg(CASE
            WHEN k = 0 THEN ys[1]
            WHEN k = len(xs) THEN ys[k]
            ELSE ys[k] + (ys[k + 1] - ys[k]) * (margin - xs[k]) / (xs[k + 1] - xs[k])
        END) AS probability
    FROM (SELECT *, len([x FOR x IN xs IF x <= margin]) AS k FROM margins)
    GROUP BY message_id, model_version
)
SELECT
    message_id, model_version, transaction_id, first_margin, probability,
    -pow(2, -mean / path_norm) AS raw_score,
    least(1, greatest(0, (anomaly_high - raw_score) / (anomaly_high - anomaly_low + 0.000001)))
        AS anomaly_score,
    least(1, 0.8 * probability + 0.2 * anomaly_score) AS risk,
    CASE WHEN risk >= 0.65 THEN 'DECLINE' WHEN risk >= 0.30 THEN 'REVIEW' ELSE 'APPROVE' END
        AS decision
FROM inputs
JOIN probabilities USING (message_id, model_version)
JOIN (FROM ensembles WHERE tree_kind = 'detector') USING (message_id, model_version)
