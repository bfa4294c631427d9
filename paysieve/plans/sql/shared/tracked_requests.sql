-- The valid requests' values of the tracked features, by day.
SELECT series, sent_at::DATE AS period, x
FROM {{valid_requests}} UNPIVOT (x FOR series IN (amount, v14, v10, v4, v12))
