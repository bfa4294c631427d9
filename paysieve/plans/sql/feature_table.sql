SELECT
    row_id,
    split_name,
    is_fraud,
    * EXCLUDE (
        row_id, split_name, is_fraud, account_id, components, features,
        n_rows, amount_mean, amount_q1, amount_median, amount_q3, amount_iqr
    )
FROM {{history_features}}
