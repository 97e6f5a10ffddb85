SELECT txn_date, source_type, summary_field, sum(greatest(amount, 0))::DECIMAL(28, 2) AS positive_amount,
       sum(least(amount, 0))::DECIMAL(28, 2) AS negative_amount, count(*) AS record_count,
       count(*) FILTER (received_at::DATE - txn_date > 31) AS late_count,
       sum(IF(received_at::DATE - txn_date > 31, amount, 0))::DECIMAL(28, 2) AS late_amount
FROM routed WHERE txn_date IS NOT NULL GROUP BY ALL
