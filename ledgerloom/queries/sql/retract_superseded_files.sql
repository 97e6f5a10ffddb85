WITH remaining_ledger AS (FROM ledger ANTI JOIN superseded USING (source_type, source_file)),
     remaining AS (WITH ledger AS (FROM remaining_ledger) FROM (${reconcile}))
SELECT record_ref, coalesce(a.payment_amount, 0) AS payment_amount,
       coalesce(a.settlement_amount, 0) AS settlement_amount, coalesce(a.difference, 0) AS difference,
       coalesce(a.payment_row_count, 0) AS payment_row_count,
       coalesce(a.settlement_row_count, 0) AS settlement_row_count, a.status, b.status AS previous_status,
       b.difference AS previous_difference, IF(a.status IS NULL, 'deleted', 'updated') AS merge_action
FROM reconcile b LEFT JOIN remaining a USING (record_ref)
WHERE record_ref IN (SELECT record_ref FROM routed JOIN superseded USING (source_type, source_file))
