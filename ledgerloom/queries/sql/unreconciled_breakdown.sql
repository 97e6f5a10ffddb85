SELECT status, type_key, summary_field, count(*) AS key_count, sum(open_amount)::DECIMAL(28, 2) AS net_amount
FROM open_items GROUP BY ALL
