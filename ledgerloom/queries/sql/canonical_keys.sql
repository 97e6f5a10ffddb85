WITH texts AS (
    SELECT 'payment' AS source_type, false AS is_rule, unnest(['transaction_type', 'description']) AS column_name,
           unnest([coalesce(transaction_type, ''), coalesce(description, '')]) AS raw_text
    FROM payment_rows
    UNION ALL
    SELECT 'payment', true, unnest(['transaction_type', 'description', 'amount_field']),
           unnest([transaction_type, description, amount_field])
    FROM payment_rules
    UNION ALL
    SELECT 'settlement', false, unnest(['transaction_type', 'amount_type', 'amount_description']),
           unnest([coalesce(transaction_type, ''), coalesce(amount_type, ''), coalesce(amount_description, '')])
    FROM settlement_rows
    UNION ALL
    SELECT 'settlement', true, unnest(['transaction_type', 'amount_type', 'amount_description']),
           unnest([transaction_type, amount_type, amount_description])
    FROM settlement_rules
)
SELECT source_type, column_name, raw_text, canonical_key,
       bool_or(is_rule AND is_any AND column_name LIKE '%description') AS is_wildcard,
       count(*) FILTER (NOT is_rule) AS row_count, count(*) FILTER (is_rule) AS rule_count
FROM texts JOIN (${spelling_keys}) USING (raw_text) GROUP BY ALL
