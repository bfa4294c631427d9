-- The history's finite values of the tracked features.
SELECT series, x
FROM card_transactions UNPIVOT (x FOR series IN (amount, v14, v10, v4, v12))
WHERE isfinite(x)
