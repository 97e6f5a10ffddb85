SELECT order_id, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS payment_amount,
       coalesce(sum(settled), 0)::DECIMAL(28, 2) AS settlement_amount,
       sum(coalesce(paid, -settled))::DECIMAL(28, 2) AS difference, count(DISTINCT record_ref) AS key_count,
       count(DISTINCT record_ref) FILTER (status = 'reconciled') AS reconciled_keys,
       CASE reconciled_keys WHEN key_count THEN 'full' WHEN 0 THEN 'none' ELSE 'partial' END AS order_status
FROM routed JOIN reconcile USING (record_ref) WHERE order_id IS NOT NULL GROUP BY order_id
