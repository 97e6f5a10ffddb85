SELECT coalesce(summary_field, '') AS summary_field, source_type, type_key, exact_key,
       IF(source_type = 'payment', '', wildcard_key) AS detail_key, count(*) AS component_count,
       count(DISTINCT record_ref) AS key_count, sum(amount)::DECIMAL(28, 2) AS net_amount
FROM ledger JOIN reconcile USING (record_ref) WHERE amount <> 0 AND status = 'reconciled' GROUP BY ALL
