SELECT record_ref, source_type, source_file, source_line, component_ordinal, summary_field, amount
FROM routed JOIN mismatches USING (record_ref)
WINDOW equal_amounts AS (PARTITION BY record_ref, amount)
QUALIFY row_number() OVER (
    PARTITION BY record_ref, amount, source_type ORDER BY source_file, source_line, component_ordinal
) > least(count(paid) OVER equal_amounts, count(settled) OVER equal_amounts)
