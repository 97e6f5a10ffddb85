SELECT settlement_id, IF(min(source_type) = max(source_type), min(source_type) || ' only', 'both') AS presence,
       count(DISTINCT source_file) FILTER (source_type = 'payment') AS payment_files,
       count(DISTINCT source_file) FILTER (source_type = 'settlement') AS settlement_files,
       sum(IF(source_type = 'payment' AND summary_field IS NOT NULL, amount, 0))::DECIMAL(28, 2) AS payment_amount,
       sum(IF(source_type = 'settlement' AND summary_field IS NOT NULL, amount, 0))::DECIMAL(28, 2)
           AS settlement_amount,
       min(txn_date) AS first_date, max(txn_date) AS last_date
FROM ledger WHERE settlement_id IS NOT NULL GROUP BY settlement_id
