SELECT r.source_type, rule_id, r.source_line, count(amount) AS component_count,
       count(*) FILTER (amount <> 0) AS nonzero_count, count(summary_field) AS routed_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount,
       sum(IF(summary_field IS NULL, 0, amount))::DECIMAL(28, 2) AS routed_amount
FROM rules r LEFT JOIN ledger l ON l.source_type = r.source_type AND matched_rule_id = rule_id GROUP BY ALL
