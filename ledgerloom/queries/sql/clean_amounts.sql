SELECT source_type, source_file, source_line, field_name, amount, amount IS NULL AS is_bad FROM money_cells
