SELECT source_type, matched_rule_id AS rule_id, type_key, wildcard_key, summary_field, count(*) AS component_count,
       sum(amount)::DECIMAL(28, 2) AS net_amount
FROM routed WHERE match_score = 0 GROUP BY ALL
