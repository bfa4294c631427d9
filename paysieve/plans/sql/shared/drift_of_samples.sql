-- Drift of `later` from `earlier`, for each series and period in `compared`.
WITH pooled AS (
    SELECT series, period, x, 1 AS old, 0 AS new FROM earlier JOIN compared USING (series)
    UNION ALL
    SELECT series, period, x, 0, 1 FROM later
),
gaps AS (
    SELECT
        *,
        sum(old) OVER rising / nullif(sum(old) OVER whole, 0)
            - sum(new) OVER rising / nullif(sum(new) OVER whole, 0) AS gap
    FROM pooled
    WINDOW
        whole AS (PARTITION BY series, period),
        rising AS (PARTITION BY series, period ORDER BY x)
),
tested AS (
    SELECT
        series,
        period,
        count(*) FILTER (old = 1) AS n_reference,
        count(*) FILTER (new = 1) AS n_current,
        coalesce(max(abs(gap)), 0) AS ks_statistic,
        ks_statistic * sqrt(n_reference * n_current / greatest(n_reference + n_current, 1)) AS z
    FROM compared
    LEFT JOIN gaps USING (series, period)
    GROUP BY series, period
),
indexed AS (SELECT series, period, sum(psi_term) AS terms FROM {{bins_of_samples}} GROUP BY ALL)
SELECT
    period, series, n_reference, n_current,
    coalesce(terms, 0) AS psi,
    ks_statistic,
    if(z < 0.1, 1, round(
        2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 101)]), 6
    )) AS ks_p_value,
    CASE WHEN psi >= 0.25 THEN 'ALERT_SIGNIFICANT_DRIFT'
        WHEN psi >= 0.10 THEN 'WARNING_MODERATE_DRIFT' ELSE 'STABLE' END AS status
FROM tested
LEFT JOIN indexed USING (series, period)
