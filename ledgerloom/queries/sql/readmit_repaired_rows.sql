-- Rebuilds everything with the corrections written in, and keeps the components that the first ledger lacks.
WITH corrected_cells AS (
    SELECT c.* REPLACE (coalesce(c.amount, TRY_CAST(implied_amount AS DECIMAL(18, 2))) AS amount)
    FROM money_cells c LEFT JOIN implied_amounts USING (source_type, source_file, source_line, field_name)
), corrected_ledger AS (
    WITH money_cells AS (FROM corrected_cells) FROM (${ledger})
), corrected_results AS (
    WITH ledger AS (FROM corrected_ledger) FROM (${reconcile})
)
SELECT source_type, source_file, source_line, component_ordinal, l.amount, record_ref, summary_field,
       c.amount IS NULL AS is_repaired, c.raw_amount, b.status AS previous_status, b.difference AS previous_difference,
       a.status, a.difference
FROM corrected_ledger l
ANTI JOIN ledger USING (source_type, source_file, source_line)
JOIN money_cells c USING (source_type, source_file, source_line, component_ordinal)
LEFT JOIN reconcile b USING (record_ref)
LEFT JOIN corrected_results a USING (record_ref)
