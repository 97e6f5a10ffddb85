SELECT type_key, count(DISTINCT (source_file, source_line)) AS row_count,
       sum(IF(amount_field = 'total', amount, 0))::DECIMAL(28, 2) AS stated_amount,
       sum(IF(summary_field IS NULL, 0, amount))::DECIMAL(28, 2) AS routed_amount,
       (stated_amount - routed_amount)::DECIMAL(28, 2) AS gap
FROM ledger WHERE source_type = 'payment' GROUP BY type_key
