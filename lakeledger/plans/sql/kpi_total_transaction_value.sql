SELECT sum(amount) AS total_transaction_value, avg(amount) AS avg_transaction_value,
       max(amount) AS max_transaction_value, min(amount) AS min_transaction_value
FROM fact WHERE is_successful = 1
