SELECT record_ref,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS payment_amount,
       coalesce(sum(settled), 0)::DECIMAL(28, 2) AS settlement_amount,
       (payment_amount - settlement_amount)::DECIMAL(28, 2) AS difference,
       count(paid) AS payment_row_count, count(settled) AS settlement_row_count,
       CASE WHEN count(settled) = 0 THEN 'unreconciled_payment'
            WHEN count(paid) = 0 THEN 'unreconciled_settlement' ELSE 'reconciled' END AS status
FROM routed GROUP BY record_ref
