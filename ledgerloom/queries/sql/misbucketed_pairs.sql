SELECT a.summary_field AS bucket_a, b.summary_field AS bucket_b, count(*) AS key_count,
       sum(a.difference)::DECIMAL(28, 2) AS net_amount, sum(abs(a.difference))::DECIMAL(28, 2) AS absolute_amount
FROM reconcile_by_bucket a JOIN reconcile_by_bucket b USING (record_ref)
WHERE a.key_status = 'reconciled' AND a.difference <> 0 AND a.difference = -b.difference
  AND a.summary_field < b.summary_field
GROUP BY ALL
