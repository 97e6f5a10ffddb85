SELECT record_ref, summary_field,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS payment_amount,
       coalesce(sum(settled), 0)::DECIMAL(28, 2) AS settlement_amount,
       sum(coalesce(paid, -settled))::DECIMAL(28, 2) AS difference,
       CASE WHEN count(settled) = 0 THEN 'unreconciled_payment'
            WHEN count(paid) = 0 THEN 'unreconciled_settlement' ELSE 'reconciled' END AS bucket_status,
       status AS key_status
FROM routed JOIN reconcile USING (record_ref) GROUP BY record_ref, summary_field, status
