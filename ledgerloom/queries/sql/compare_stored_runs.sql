WITH earlier AS (FROM ledger WHERE received_at < TIMESTAMP '2024-03-01'),
     patched AS (WITH rules AS (FROM patch_rules) FROM (${ledger})),
     later AS (FROM patched ANTI JOIN superseded USING (source_type, source_file)),
     paired AS (
    SELECT source_type, amount, b.record_ref AS key_b, b.summary_field AS bucket_b, b.received_at IS NOT NULL AS in_b,
           a.record_ref AS key_a, a.summary_field AS bucket_a, a.received_at IS NOT NULL AS in_a,
           coalesce(key_a = key_b AND bucket_a = bucket_b, false) AS stayed
    FROM earlier b FULL JOIN later a USING (source_type, source_file, source_line, component_ordinal, amount)
), entries AS (
    SELECT source_type, key_b AS record_ref, bucket_b AS summary_field, stayed, amount AS was,
           IF(in_a, 0, amount) AS removed, IF(in_a AND NOT stayed, amount, 0) AS went
    FROM paired WHERE bucket_b IS NOT NULL
    UNION ALL BY NAME
    SELECT source_type, key_a AS record_ref, bucket_a AS summary_field, stayed, amount AS became,
           IF(in_b, 0, amount) AS added, IF(in_b AND NOT stayed, amount, 0) AS came
    FROM paired WHERE bucket_a IS NOT NULL
), sums AS (
    SELECT source_type, record_ref, summary_field, sum(was) AS amount_before, sum(added) AS added_amount,
           sum(removed) AS removed_amount, sum(came) AS moved_in, sum(went) AS moved_out, sum(became) AS amount_after
    FROM entries GROUP BY ALL HAVING NOT bool_and(stayed)
)
SELECT source_type, record_ref, summary_field, CAST(coalesce(COLUMNS('amount|moved'), 0) AS DECIMAL(28, 2)) FROM sums
