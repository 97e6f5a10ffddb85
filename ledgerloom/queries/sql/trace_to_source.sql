SELECT record_ref, source_type, source_file, source_line, component_ordinal, amount, matched_rule_id, summary_field,
       raw_amount, raw_row
FROM ledger JOIN mismatches USING (record_ref) JOIN raw_rows USING (source_type, source_file, source_line)
