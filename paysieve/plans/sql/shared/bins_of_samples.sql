-- Decile bins of `earlier` (series, x) against each period of `later` (series, period, x).
WITH edges AS (
    SELECT DISTINCT series, round(unnest(deciles), 9) AS edge
    FROM (
        SELECT series, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS deciles
        FROM earlier
        GROUP BY series
    )
),
bins AS (
    SELECT
        series,
        (row_number() OVER rising - 1)::INT AS bin_no,
        lag(edge) OVER rising AS bin_low,
        edge AS bin_high
    FROM (FROM edges UNION SELECT series, NULL FROM edges)
    WINDOW rising AS (PARTITION BY series ORDER BY edge NULLS LAST)
),
counted AS (
    SELECT
        b.*,
        p.period,
        count(*) FILTER (is_earlier) AS n_reference,
        count(*) FILTER (s.period = p.period) AS n_current
    FROM bins AS b
    JOIN (SELECT DISTINCT series, period FROM later) AS p USING (series)
    LEFT JOIN (SELECT *, true AS is_earlier FROM earlier UNION ALL BY NAME FROM later) AS s
        ON s.series = b.series
        AND x >= coalesce(bin_low, '-inf'::DOUBLE)
        AND x < coalesce(bin_high, 'inf'::DOUBLE)
    GROUP BY ALL
),
smoothed AS (
    SELECT
        *,
        n_reference / sum(n_reference) OVER one_sample + 0.0001 AS expected,
        n_current / sum(n_current) OVER one_sample + 0.0001 AS observed
    FROM counted
    WINDOW one_sample AS (PARTITION BY series, period)
)
SELECT
    series, period, bin_no, bin_low, bin_high, n_reference, n_current,
    expected / sum(expected) OVER (PARTITION BY series, period) AS reference_share,
    observed / sum(observed) OVER (PARTITION BY series, period) AS current_share,
    (current_share - reference_share) * ln(current_share / reference_share) AS psi_term
FROM smoothed
