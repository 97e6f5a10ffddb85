-- The rules with the canonical forms of their three match values.
WITH texts AS (SELECT unnest([transaction_type, exact_value, wildcard_value]) AS raw_text FROM rules),
     spelt AS (${spelling_keys})
SELECT r.*, t.canonical_key AS type_key, e.canonical_key AS exact_key, w.canonical_key AS wildcard_key,
       r.transaction_type = '' AS any_type, w.is_any AS any_value
FROM rules r
JOIN spelt t ON t.raw_text = r.transaction_type
JOIN spelt e ON e.raw_text = r.exact_value
JOIN spelt w ON w.raw_text = r.wildcard_value
