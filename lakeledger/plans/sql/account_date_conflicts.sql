SELECT f.transaction_id, f.account_id, a.account_status, a.opening_date, a.closing_date, f.transaction_date,
  f.transaction_status, f.amount,
  CASE WHEN f.transaction_date < a.opening_date THEN 'before_opening' ELSE 'after_closing' END AS conflict
FROM fact f JOIN dim_account a ON f.account_id = a.account_id
WHERE f.transaction_date < a.opening_date OR (a.closing_date IS NOT NULL AND f.transaction_date > a.closing_date)
