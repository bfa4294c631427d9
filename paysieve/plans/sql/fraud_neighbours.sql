WITH frauds AS (
    SELECT row_id, features FROM {{history_features}} WHERE split_name = 'train' AND is_fraud = 1
),
pairs AS (
    SELECT a.row_id, b.row_id AS neighbour_row_id, list_distance(a.features, b.features) AS distance
    FROM frauds AS a
    JOIN frauds AS b ON a.row_id != b.row_id
)
SELECT
    row_id,
    (row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_row_id))::INT
        AS neighbour_no,
    neighbour_row_id,
    distance
FROM pairs
QUALIFY neighbour_no <= 5
