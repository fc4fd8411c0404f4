, holders AS (SELECT DISTINCT customer_id FROM silver_accounts)
SELECT upper(trim(c.kyc_level)) AS kyc_level, count(*) AS customers, count(h.customer_id) AS account_holders
FROM silver_customers c LEFT JOIN holders h ON h.customer_id = c.customer_id
GROUP BY upper(trim(c.kyc_level))
