SELECT * FROM ledger WHERE record_ref IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_ref, source_type ORDER BY summary_field IS NULL, source_file, source_line, component_ordinal
) = 1
