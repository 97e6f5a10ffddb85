WITH inspected AS (
    SELECT *, count(*) OVER same_key AS group_size, arg_min(rule_id, source_line) OVER same_key AS winner_id,
           ['txn_ref', 'sku', 'settlement_id', 'shipment_id', 'merchant_order_id', 'description', 'date'] AS known,
           string_split(record_ref_template, '+') AS tokens
    FROM keyed_rules
    WINDOW same_key AS (PARTITION BY source_type, any_type, type_key, exact_key, any_value, wildcard_key)
), defects AS (
    SELECT source_type, rule_id, winner_id, unnest([
        IF(group_size > 1, 'duplicate_key', NULL),
        IF(record_ref_template = '', 'empty_template', NULL),
        IF(len(list_filter(tokens, lambda t: NOT list_contains(known, t) AND regexp_matches(t, '[a-z]'))) > 0,
           'stray_token', NULL),
        IF(len(list_filter(tokens, lambda t: list_contains(known, t))) > len(list_intersect(tokens, known)),
           'repeated_token', NULL),
        IF(source_type = 'payment' AND exact_key NOT IN (
               'PRODUCT_SALES', 'SHIPPING_CREDITS', 'GIFT_WRAP_CREDITS', 'PROMOTIONAL_REBATES', 'SALES_TAX_COLLECTED',
               'LOW_VALUE_GOODS', 'SELLING_FEES', 'FBA_FEES', 'OTHER_TRANSACTION_FEES', 'OTHER', 'TOTAL'),
           'unknown_field', NULL),
        IF(regexp_matches(transaction_type || exact_value || wildcard_value, '[^\x00-\x7f]'), 'non_ascii_key', NULL)
    ]) AS defect
    FROM inspected
)
SELECT d.source_type, d.rule_id, defect, component_count, net_amount
FROM defects d JOIN rule_usage u
  ON u.source_type = d.source_type AND u.rule_id = IF(defect = 'duplicate_key', winner_id, d.rule_id)
WHERE defect IS NOT NULL
