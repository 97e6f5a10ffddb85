WITH earlier_ledger AS (FROM ledger WHERE received_at < TIMESTAMP '2024-03-01'),
     earlier AS (WITH ledger AS (FROM earlier_ledger) FROM (${reconcile}))
SELECT r.*, e.status AS previous_status,
       CASE WHEN e.status IS NULL THEN 'inserted'
            WHEN record_ref IN (SELECT record_ref FROM routed WHERE received_at >= TIMESTAMP '2024-03-01')
            THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM reconcile r LEFT JOIN earlier e USING (record_ref)
