SELECT source_type, source_file, source_line, component_ordinal, transaction_type, description, amount_type,
       amount_description, amount_field, amount, order_id, sku, settlement_id, shipment_id, merchant_order_id,
       txn_date, record_ref, matched_rule_id, summary_field, match_ambiguous
FROM ledger
