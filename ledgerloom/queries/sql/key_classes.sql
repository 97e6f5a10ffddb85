SELECT record_ref, payment_amount, CASE
           WHEN r.status = 'reconciled' THEN IF(difference = 0, 'rebucketed', 'amount_mismatch')
           WHEN r.status = 'unreconciled_settlement' THEN 'settlement_only'
           WHEN transaction_status = 'Deferred' THEN 'deferred'
           WHEN transaction_status = 'Released' AND settlement_id IS NOT NULL AND settlement_id NOT IN (
               SELECT settlement_id FROM ledger WHERE source_type = 'settlement' AND settlement_id IS NOT NULL
           ) THEN 'settlement_not_supplied'
           ELSE 'unexplained' END AS cause
FROM reconcile r LEFT JOIN open_items USING (record_ref)
