SELECT record_ref,
       CASE WHEN b.status IS NULL THEN 'added' WHEN a.status IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       b.status AS status_before, a.status AS status_after,
       b.payment_amount AS payment_before, a.payment_amount AS payment_after,
       b.settlement_amount AS settlement_before, a.settlement_amount AS settlement_after
FROM reconcile b FULL JOIN patched_results a USING (record_ref)
WHERE (b.payment_amount, b.settlement_amount, b.payment_row_count, b.settlement_row_count)
      IS DISTINCT FROM (a.payment_amount, a.settlement_amount, a.payment_row_count, a.settlement_row_count)
