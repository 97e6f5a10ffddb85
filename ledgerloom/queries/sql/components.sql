-- One row per amount, with what the audits need from its source row.
WITH source_rows AS (
    SELECT 'payment' AS source_type, source_file, source_line, received_at, transaction_type, description,
           order_id, sku, settlement_id, transaction_status, txn_date
    FROM payment_rows JOIN clean_release_times USING (source_file, source_line)
    UNION ALL BY NAME
    SELECT 'settlement' AS source_type, source_file, source_line, received_at, transaction_type, amount_type,
           amount_description, order_id, sku, settlement_id, shipment_id, merchant_order_id, txn_date
    FROM settlement_rows JOIN clean_posted_dates USING (source_file, source_line)
), amounts AS (
    SELECT source_type, source_file, source_line, component_ordinal,
           nullif(transaction_type, '') AS transaction_type, nullif(description, '') AS description,
           nullif(amount_type, '') AS amount_type, nullif(amount_description, '') AS amount_description,
           nullif(field_name, 'amount') AS amount_field, amount,
           nullif(order_id, '') AS order_id, nullif(sku, '') AS sku, nullif(settlement_id, '') AS settlement_id,
           nullif(shipment_id, '') AS shipment_id, nullif(merchant_order_id, '') AS merchant_order_id,
           txn_date, transaction_status, received_at, raw_amount
    FROM source_rows JOIN money_cells USING (source_type, source_file, source_line)
    QUALIFY bool_and(amount IS NOT NULL) OVER (PARTITION BY source_type, source_file, source_line)
), texts AS (
    SELECT unnest(['', transaction_type, description, amount_type, amount_description, amount_field]) AS raw_text
    FROM amounts
), spelt AS (${spelling_keys})
SELECT a.*, t.canonical_key AS type_key, e.canonical_key AS exact_key, w.canonical_key AS wildcard_key
FROM amounts a
JOIN spelt t ON t.raw_text = coalesce(transaction_type, '')
JOIN spelt e ON e.raw_text = coalesce(amount_field, amount_type, '')
JOIN spelt w ON w.raw_text = coalesce(description, amount_description, '')
