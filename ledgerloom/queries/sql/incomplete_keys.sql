SELECT source_type, matched_rule_id AS rule_id, record_ref_template, placeholder, count(*) AS routed_count,
       count(*) FILTER (segment IS NULL) AS component_count,
       sum(IF(segment IS NULL, amount, 0))::DECIMAL(28, 2) AS net_amount
FROM (
    SELECT *,
           unnest(['txn_ref', 'sku', 'settlement_id', 'shipment_id', 'merchant_order_id', 'description', 'date'])
               AS placeholder,
           unnest([order_id, sku, settlement_id, shipment_id, merchant_order_id, description, txn_date::VARCHAR])
               AS segment
    FROM routed
)
WHERE list_contains(string_split(record_ref_template, '+'), placeholder)
GROUP BY ALL HAVING component_count > 0
