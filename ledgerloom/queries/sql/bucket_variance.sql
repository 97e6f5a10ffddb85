SELECT summary_field,
       coalesce(sum(paid) FILTER (status = 'reconciled'), 0)::DECIMAL(28, 2) AS payment_reconciled,
       coalesce(sum(settled) FILTER (status = 'reconciled'), 0)::DECIMAL(28, 2) AS settlement_reconciled,
       (payment_reconciled - settlement_reconciled)::DECIMAL(28, 2) AS reconciled_gap,
       coalesce(sum(paid) FILTER (status <> 'reconciled'), 0)::DECIMAL(28, 2) AS payment_only,
       coalesce(sum(settled) FILTER (status <> 'reconciled'), 0)::DECIMAL(28, 2) AS settlement_only
FROM routed JOIN reconcile USING (record_ref) GROUP BY summary_field
