WITH largest AS (
    FROM consolidated_listing WHERE order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY status ORDER BY abs(difference) DESC, record_ref) = 1
), answers AS (
    SELECT 'record_ref' AS lookup_field, record_ref AS lookup_value, * FROM ledger
    WHERE record_ref IN (SELECT record_ref FROM largest)
    UNION ALL SELECT 'order_id', order_id, * FROM ledger WHERE order_id IN (SELECT order_id FROM largest)
    UNION ALL SELECT 'settlement_id', settlement_id, * FROM ledger
    WHERE settlement_id IN (SELECT settlement_id FROM largest)
)
SELECT lookup_field, lookup_value, source_type, source_file, source_line, component_ordinal, record_ref, amount,
       summary_field, status AS key_status, difference AS key_difference, raw_row
FROM answers JOIN raw_rows USING (source_type, source_file, source_line) LEFT JOIN reconcile USING (record_ref)
