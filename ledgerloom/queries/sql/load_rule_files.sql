WITH files AS (SELECT *, ',' AS separator FROM rule_files)
SELECT source_type, source_line - 1 AS rule_id, source_line, cells[1] AS transaction_type,
       coalesce(cells[IF(source_type = 'payment', 3, 2)], '') AS exact_value,
       coalesce(cells[IF(source_type = 'payment', 2, 3)], '') AS wildcard_value,
       coalesce(cells[4], '') AS record_ref_template,
       coalesce(cells[5], '') AS summary_field_positive, coalesce(cells[6], '') AS summary_field_negative
FROM (${file_records}) WHERE source_line > 1
