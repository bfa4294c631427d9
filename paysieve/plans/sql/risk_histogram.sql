WITH scores AS (SELECT risk_score FROM {{current_writes}} WHERE isfinite(risk_score)),
extent AS (
    SELECT
        if(min(risk_score) = max(risk_score), 0.5, 0) AS widening,
        min(risk_score) - widening AS low,
        max(risk_score) + widening AS high
    FROM scores
    HAVING count(*) > 0
),
bins AS (
    SELECT
        i::INT AS bin_no,
        round(low + i * (high - low) / 20, 9) AS bin_low,
        round(low + (i + 1) * (high - low) / 20, 9) AS bin_high
    FROM extent, range(20) AS steps (i)
)
SELECT bins.*, count(risk_score) AS n_transactions
FROM bins
LEFT JOIN scores ON (bin_no = 0 OR risk_score >= bin_low) AND (bin_no = 19 OR risk_score < bin_high)
GROUP BY ALL
