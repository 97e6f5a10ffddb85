WITH payment_rows AS (SELECT *, NULL::TIMESTAMP AS received_at FROM scan_payments),
     settlement_rows AS (SELECT *, NULL::TIMESTAMP AS received_at FROM scan_settlements)
SELECT source_file, source_type, count(*) AS component_count, count(matched_rule_id) AS matched_count,
       count(summary_field) AS routed_count,
       sum(IF(summary_field IS NULL, 0, amount))::DECIMAL(28, 2) AS routed_amount,
       count(DISTINCT record_ref) FILTER (summary_field IS NOT NULL) AS key_count
FROM (${ledger}) GROUP BY ALL
