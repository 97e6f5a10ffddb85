SELECT count(*) AS reconciled_keys, coalesce(sum(payment_amount), 0)::DECIMAL(28, 2) AS payment_amount,
       coalesce(sum(settlement_amount), 0)::DECIMAL(28, 2) AS settlement_amount,
       coalesce(sum(difference), 0)::DECIMAL(28, 2) AS gap, count(*) FILTER (difference <> 0) AS differing_keys,
       coalesce(sum(abs(difference)), 0)::DECIMAL(28, 2) AS absolute_gap,
       coalesce(max(abs(difference)), 0)::DECIMAL(28, 2) AS largest_gap
FROM reconcile WHERE status = 'reconciled'
