SELECT r.record_ref, status,
       CASE status WHEN 'reconciled' THEN 'payment+settlement' WHEN 'unreconciled_payment' THEN 'payment only'
                   ELSE 'settlement only' END AS source,
       coalesce(p.transaction_type, '') AS payment_transaction_type,
       coalesce(p.description, '') AS payment_description,
       coalesce(p.amount_field, '') AS payment_amount_field,
       coalesce(p.summary_field, '') AS payment_summary_field,
       coalesce(s.transaction_type, '') AS settlement_transaction_type,
       coalesce(s.amount_type, '') AS settlement_amount_type,
       coalesce(s.amount_description, '') AS settlement_amount_description,
       coalesce(s.summary_field, '') AS settlement_summary_field,
       coalesce(p.sku, s.sku, '') AS sku, coalesce(p.order_id, s.order_id, '') AS order_id,
       coalesce(p.settlement_id, s.settlement_id, '') AS settlement_id,
       coalesce(CAST(coalesce(p.txn_date, s.txn_date) AS VARCHAR), '') AS txn_date,
       payment_amount, settlement_amount, difference, payment_row_count, settlement_row_count,
       coalesce(p.transaction_status, '') AS payment_transaction_status
FROM reconcile r
LEFT JOIN representatives p ON p.record_ref = r.record_ref AND p.source_type = 'payment'
LEFT JOIN representatives s ON s.record_ref = r.record_ref AND s.source_type = 'settlement'
