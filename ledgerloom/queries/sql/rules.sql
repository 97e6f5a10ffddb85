-- Both stored rule tables in their common shape.
SELECT 'payment' AS source_type, rule_id, source_line, transaction_type,
       amount_field AS exact_value, description AS wildcard_value,
       record_ref_template, summary_field_positive, summary_field_negative
FROM payment_rules
UNION ALL
SELECT 'settlement', rule_id, source_line, transaction_type, amount_type, amount_description,
       record_ref_template, summary_field_positive, summary_field_negative
FROM settlement_rules
