SELECT source_type, count(DISTINCT source_file) AS file_count, count(DISTINCT settlement_id) AS settlement_count,
       count(DISTINCT order_id) AS order_count, min(txn_date) AS first_date, max(txn_date) AS last_date,
       count(*) AS component_count, count(*) FILTER (txn_date IS NULL) AS undated_count
FROM components GROUP BY ALL
