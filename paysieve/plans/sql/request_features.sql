SELECT message_id, transaction_id, features
FROM {{release_inputs}}
WHERE model_version = 'linear_r3'
