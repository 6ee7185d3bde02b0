WITH checked AS (
    SELECT DISTINCT record_id, cust_id, CASE
        WHEN strlen(cust_name) > 35 OR strlen(state) > 20 OR strlen(city) > 20 OR strlen(segment) > 15
            OR region_id NOT BETWEEN -9 AND 9 OR zip NOT BETWEEN -99999 AND 99999 THEN 'bad_value'
        WHEN segment NOT IN ('', 'Consumer', 'Corporate', 'Home Office', 'Small Business') THEN 'domain'
        WHEN cust_id IS NULL THEN 'null_key'
        WHEN region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM managers) THEN 'orphan'
    END AS reason
    FROM customer_feed
)
SELECT record_id, cust_id, CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN cust_id IN (SELECT cust_id FROM customers) THEN 'duplicate_key'
    WHEN record_id > min(record_id) OVER (PARTITION BY cust_id, reason) THEN 'duplicate_key'
    ELSE 'inserted'
END AS outcome
FROM checked
