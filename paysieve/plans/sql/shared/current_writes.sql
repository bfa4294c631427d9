-- The last write of every transaction.
SELECT *, coalesce(model_version, 'unknown') AS known_version
FROM audit_writes
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY logged_at DESC, write_id DESC) = 1
