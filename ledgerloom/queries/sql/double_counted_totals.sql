SELECT source_file, source_line, t.matched_rule_id AS total_rule_id, t.summary_field AS total_bucket,
       t.amount AS total_amount, count(*) AS other_routed_count, sum(o.amount)::DECIMAL(28, 2) AS other_routed_amount
FROM routed t JOIN routed o USING (source_file, source_line)
WHERE t.amount_field = 'total' AND o.amount_field <> 'total' GROUP BY ALL
