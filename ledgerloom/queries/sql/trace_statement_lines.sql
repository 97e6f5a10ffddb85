SELECT line_no, record_ref, source_type, source_file, source_line, status AS key_status,
       count(DISTINCT component_ordinal) AS component_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS line_amount, raw_row
FROM routed r JOIN line_slices s ON s.summary_field = r.summary_field AND s.amount_sign = sign(r.amount)
JOIN reconcile USING (record_ref) JOIN raw_rows USING (source_type, source_file, source_line)
WHERE NOT in_subtotal GROUP BY ALL
