SELECT source_type, type_key, exact_key, count(*) AS component_count, count(*) FILTER (amount <> 0) AS nonzero_count,
       sum(amount)::DECIMAL(28, 2) AS net_amount, sum(abs(amount))::DECIMAL(28, 2) AS absolute_amount
FROM ledger WHERE matched_rule_id IS NULL GROUP BY ALL
