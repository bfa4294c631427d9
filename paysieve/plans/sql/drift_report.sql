-- For small samples, `walk` draws the pooled values one by one and keeps the chance of each count of
-- reference values, from `low` on, with which the gap has stayed below the statistic.
WITH RECURSIVE earlier AS {{tracked_history}},
later AS (SELECT series, 'live' AS period, x FROM {{tracked_requests}}),
compared AS (SELECT unnest(['amount', 'v14', 'v10', 'v4', 'v12']) AS series, 'live' AS period),
report AS MATERIALIZED (SELECT series AS feature, * EXCLUDE (series, period) FROM {{drift_of_samples}}),
walk(feature, n, total, bound, drawn, low, chances) AS (
    SELECT feature, n_reference, n_reference + n_current, round(ks_statistic * n_reference * n_current)::BIGINT,
        0, 0::BIGINT, [1::DOUBLE]
    FROM report
    WHERE greatest(n_reference, n_current) <= 10000 AND ks_statistic > 0
    UNION ALL
    SELECT feature, n, total, bound, drawn + 1, low + (low * total - (drawn + 1) * n <= -bound)::INT,
        list_filter(
            list_transform(
                list_zip(list_append(chances, 0), list_prepend(0, chances)),
                lambda pair, j: pair[1] * (1 - (n - low - j + 1) / (total - drawn))
                    + pair[2] * (n - low - j + 2) / (total - drawn)),
            lambda chance, j: abs((low + j - 1) * total - (drawn + 1) * n) < bound)
    FROM walk
    WHERE drawn < total AND list_sum(chances) > 1e-9
)
SELECT report.* REPLACE (coalesce(round(1 - stayed_below, 6), ks_p_value) AS ks_p_value)
FROM report
LEFT JOIN (SELECT feature, min(coalesce(list_sum(chances), 0)) AS stayed_below FROM walk GROUP BY ALL) USING (feature)
