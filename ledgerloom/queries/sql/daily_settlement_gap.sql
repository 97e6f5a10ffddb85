SELECT settlement_id, txn_date, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS payment_amount,
       coalesce(sum(settled), 0)::DECIMAL(28, 2) AS settlement_amount,
       sum(coalesce(paid, -settled))::DECIMAL(28, 2) AS difference,
       (sum(difference) OVER (PARTITION BY settlement_id ORDER BY txn_date))::DECIMAL(28, 2) AS running_difference
FROM routed WHERE settlement_id IS NOT NULL AND txn_date IS NOT NULL GROUP BY settlement_id, txn_date
