SELECT source_type, 'config_lines=[' || array_to_string(tied_lines, ' ') || ']' AS lookup_key,
       array_to_string(tied_ids, ',') AS candidate_rule_ids, matched_rule_id AS chosen_rule_id,
       count(*) AS occurrence_count
FROM ledger WHERE match_ambiguous GROUP BY ALL
