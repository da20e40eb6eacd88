-- uses: scd2_customer_history
SELECT cust_id, valid_from AS changed_on, prev AS from_active, is_active AS to_active
FROM (
    SELECT *, lag(is_active) OVER (PARTITION BY cust_id ORDER BY valid_from) AS prev
    FROM scd2_customer_history
)
WHERE prev IS NOT NULL AND prev <> is_active
