WITH valid AS (
    FROM customer_feed
    WHERE cust_id IS NOT NULL
        AND (strlen(cust_name) > 35 OR strlen(state) > 20 OR strlen(city) > 20) IS NOT true
        AND (zip IS NULL OR zip BETWEEN -99999 AND 99999)
        AND (region_id IS NULL OR region_id BETWEEN -9 AND 9 AND region_id IN (SELECT region_id FROM managers))
        AND coalesce(segment, '') IN ('', 'Consumer', 'Corporate', 'Home Office', 'Small Business')
),
changes AS (
    SELECT cust_id, nullif(cust_name, ''), region_id, nullif(state, ''), nullif(city, ''), zip, nullif(segment, '')
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY changed_at DESC, record_id DESC) = 1
)
SELECT *, 'kept' AS action FROM customers ANTI JOIN changes USING (cust_id)
UNION ALL
SELECT *, if(cust_id IN (SELECT cust_id FROM customers), 'updated', 'inserted') FROM changes
