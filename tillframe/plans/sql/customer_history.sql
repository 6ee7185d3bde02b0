WITH valid AS (
    FROM customer_feed
    WHERE cust_id IS NOT NULL
        AND (strlen(cust_name) > 35 OR strlen(state) > 20 OR strlen(city) > 20) IS NOT true
        AND (zip IS NULL OR zip BETWEEN -99999 AND 99999)
        AND (region_id IS NULL OR region_id BETWEEN -9 AND 9 AND region_id IN (SELECT region_id FROM managers))
        AND coalesce(segment, '') IN ('', 'Consumer', 'Corporate', 'Home Office', 'Small Business')
),
states AS (
    SELECT *, NULL::DATE AS valid_from FROM customers
    UNION ALL
    SELECT cust_id, nullif(cust_name, ''), region_id, nullif(state, ''), nullif(city, ''), zip, nullif(segment, ''),
        changed_at::DATE
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY cust_id, changed_at::DATE ORDER BY changed_at DESC, record_id DESC) = 1
),
versions AS (
    SELECT *, (1, cust_name, region_id, state, city, zip, segment) AS attributes
    FROM states
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY cust_id ORDER BY valid_from NULLS FIRST)
)
SELECT cust_id, (row_number() OVER in_time)::INT AS version_no, cust_name, region_id, state, city, zip, segment,
    valid_from, lead(valid_from) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY cust_id ORDER BY valid_from NULLS FIRST)
