SELECT
    message_id, account_id, sent_at, transaction_id, time_s,
    v[1] AS v1, v[2] AS v2, v[3] AS v3, v[4] AS v4, v[5] AS v5, v[6] AS v6, v[7] AS v7,
    v[8] AS v8, v[9] AS v9, v[10] AS v10, v[11] AS v11, v[12] AS v12, v[13] AS v13,
    v[14] AS v14, v[15] AS v15, v[16] AS v16, v[17] AS v17, v[18] AS v18, v[19] AS v19,
    v[20] AS v20, v[21] AS v21, v[22] AS v22, v[23] AS v23, v[24] AS v24, v[25] AS v25,
    v[26] AS v26, v[27] AS v27, v[28] AS v28, amount
FROM {{checked_messages}}
WHERE failed_field IS NULL
