WITH inputs AS (
    SELECT series, split_name AS period, x
    FROM {{split_payments}} UNPIVOT (x FOR series IN (COLUMNS('^(amount|v[0-9]+)$')))
),
earlier AS (SELECT series, x FROM inputs WHERE period = 'train'),
later AS (FROM inputs WHERE period != 'train'),
compared AS (
    SELECT unnest(['amount'] || ['v' || i FOR i IN range(1, 29)]) AS series, period
    FROM unnest(['validation', 'test']) AS periods (period)
)
SELECT period AS split_name, series AS feature, * EXCLUDE (series, period)
FROM {{drift_of_samples}}
