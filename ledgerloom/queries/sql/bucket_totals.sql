SELECT source_type, summary_field, sum(greatest(amount, 0))::DECIMAL(28, 2) AS positive_amount,
       sum(least(amount, 0))::DECIMAL(28, 2) AS negative_amount, count(*) AS record_count
FROM routed GROUP BY ALL
