SELECT source_file, source_line, nullif(order_id, '') AS order_id,
       max(amount) FILTER (field_name = 'total') AS stated_total,
       sum(IF(field_name = 'total', 0, amount))::DECIMAL(28, 2) AS component_sum,
       (stated_total - component_sum)::DECIMAL(28, 2) AS gap
FROM payment_rows JOIN money_cells USING (source_file, source_line) WHERE source_type = 'payment'
GROUP BY source_file, source_line, order_id HAVING bool_and(amount IS NOT NULL) AND gap <> 0
