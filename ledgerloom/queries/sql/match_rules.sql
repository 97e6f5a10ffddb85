SELECT source_type, source_file, source_line, component_ordinal, matched_rule_id, match_score, match_ambiguous
FROM ledger
