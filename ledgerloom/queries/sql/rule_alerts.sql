SELECT IF(match_ambiguous, 'ambiguous', 'unmatched') AS alert_kind, source_type, type_key, exact_key,
       count(*) AS occurrence_count, sum(amount)::DECIMAL(28, 2) AS net_amount,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM ledger WHERE match_ambiguous OR (matched_rule_id IS NULL AND amount <> 0) GROUP BY ALL
