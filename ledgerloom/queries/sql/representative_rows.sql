SELECT record_ref, source_type, source_file, source_line, component_ordinal, transaction_type, summary_field,
       amount, order_id, sku, settlement_id, txn_date
FROM representatives
