, rel AS (
  SELECT 'accounts.customer_id' AS relation, customer_id AS ref, is_valid_customer AS ok FROM acc_s
  UNION ALL SELECT 'accounts.branch_id', branch_id, is_valid_branch FROM acc_s
  UNION ALL SELECT 'transactions.account_id', account_id, is_valid_account FROM txn_s
), raw_ids AS (
  SELECT DISTINCT 'accounts.customer_id' AS relation, trim(customer_id) AS id FROM customer_feed
  UNION ALL SELECT DISTINCT 'accounts.branch_id', trim(branch_id) FROM branch_feed
  UNION ALL SELECT DISTINCT 'transactions.account_id', trim(account_id) FROM account_feed
), orphan_keys AS (
  SELECT DISTINCT relation, ref FROM rel WHERE NOT ok AND ref IS NOT NULL
)
SELECT r.relation, count(*) AS child_rows, count(*) FILTER (WHERE NOT r.ok) AS orphan_rows,
  (SELECT count(*) FROM orphan_keys o WHERE o.relation = r.relation) AS orphan_keys,
  (SELECT count(*) FROM orphan_keys o WHERE o.relation = r.relation
     AND EXISTS (SELECT 1 FROM raw_ids i WHERE i.relation = o.relation AND i.id = o.ref)) AS rejected_parent_keys,
  (SELECT count(*) FROM orphan_keys o WHERE o.relation = r.relation
     AND NOT EXISTS (SELECT 1 FROM raw_ids i WHERE i.relation = o.relation AND i.id = o.ref)) AS never_arrived_keys
FROM rel r GROUP BY r.relation
