-- Scores every rule against every kind of component and ranks them, independently of the signature joins.
WITH scored AS (
    SELECT k.*, r.rule_id, r.source_line AS rule_line, IF(any_type, 0, 2) + IF(any_value, 0, 1) AS match_score
    FROM (SELECT DISTINCT source_type, type_key, exact_key, wildcard_key FROM components) k
    JOIN keyed_rules r ON r.source_type = k.source_type AND r.exact_key = k.exact_key
    WHERE (any_type OR r.type_key = k.type_key) AND (any_value OR r.wildcard_key = k.wildcard_key)
    QUALIFY match_score = max(match_score) OVER (PARTITION BY k.source_type, k.type_key, k.exact_key, k.wildcard_key)
), best AS (
    SELECT source_type, type_key, exact_key, wildcard_key, match_score, arg_min(rule_id, rule_line) AS rule_id,
           list(rule_line ORDER BY rule_line) AS tied_lines, list(rule_id ORDER BY rule_id) AS tied_ids
    FROM scored GROUP BY ALL
)
SELECT c.*,
       array_to_string(list_transform(string_split(r.record_ref_template, '+'), lambda token: coalesce(CASE token
           WHEN 'txn_ref' THEN order_id WHEN 'sku' THEN sku WHEN 'settlement_id' THEN settlement_id
           WHEN 'shipment_id' THEN shipment_id WHEN 'merchant_order_id' THEN merchant_order_id
           WHEN 'description' THEN description WHEN 'date' THEN CAST(txn_date AS VARCHAR)
           ELSE token END, '')), '+') AS record_ref,
       b.rule_id AS matched_rule_id,
       nullif(CASE sign(amount) WHEN 1 THEN summary_field_positive WHEN -1 THEN summary_field_negative END, '')
           AS summary_field,
       coalesce(len(tied_ids) > 1, false) AS match_ambiguous, match_score, tied_lines, tied_ids, r.record_ref_template
FROM components c
LEFT JOIN best b USING (source_type, type_key, exact_key, wildcard_key)
LEFT JOIN rules r ON r.source_type = c.source_type AND r.rule_id = b.rule_id
