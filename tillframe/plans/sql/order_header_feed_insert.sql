WITH checked AS (
    SELECT DISTINCT record_id, order_id,
        CASE WHEN strlen(status) > 10 THEN 'bad_value' WHEN order_id IS NULL THEN 'null_key' END AS reason
    FROM order_status_feed
)
SELECT record_id, order_id, CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN order_id IN (SELECT order_id FROM order_headers) THEN 'duplicate_key'
    WHEN record_id > min(record_id) OVER (PARTITION BY order_id, reason) THEN 'duplicate_key'
    ELSE 'inserted'
END AS outcome
FROM checked
