SELECT row_id, time_s, is_fraud, split_name
FROM {{split_payments}}
