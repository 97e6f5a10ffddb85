-- Matches every kind of component anew after every patch, and compares wherever its rule changed.
WITH patches AS (SELECT *, row_number() OVER (ORDER BY patch_id) AS step FROM rule_patches),
     step_rules AS (WITH rules AS (FROM patch_steps WHERE NOT is_deleted) FROM (${keyed_rules})),
     winners AS (
         SELECT k.*, step, [record_ref_template, summary_field_positive, summary_field_negative] AS effect
         FROM (SELECT DISTINCT source_type, type_key, exact_key, wildcard_key FROM components) k
         JOIN step_rules r ON r.source_type = k.source_type AND r.exact_key = k.exact_key
         WHERE (any_type OR r.type_key = k.type_key) AND (any_value OR r.wildcard_key = k.wildcard_key)
         QUALIFY row_number() OVER (
             PARTITION BY step, k.source_type, k.type_key, k.exact_key, k.wildcard_key
             ORDER BY any_type, any_value, r.source_line) = 1
     ), changes AS (
         SELECT source_type, type_key, exact_key, wildcard_key, step, [b.effect, a.effect] AS effects
         FROM (SELECT * REPLACE (step + 1 AS step) FROM winners) b
         FULL JOIN winners a USING (source_type, type_key, exact_key, wildcard_key, step)
         WHERE b.effect IS DISTINCT FROM a.effect AND step IN (SELECT step FROM patches)
     ), compared AS (
         SELECT step, amount,
                list_transform(effects, lambda e: nullif(CASE sign(amount) WHEN 1 THEN e[2] WHEN -1 THEN e[3] END, ''))
                    AS buckets,
                list_transform(effects, lambda e: array_to_string(list_transform(string_split(e[1], '+'), lambda token:
                    coalesce(CASE token
                        WHEN 'txn_ref' THEN order_id WHEN 'sku' THEN sku WHEN 'settlement_id' THEN settlement_id
                        WHEN 'shipment_id' THEN shipment_id WHEN 'merchant_order_id' THEN merchant_order_id
                        WHEN 'description' THEN description WHEN 'date' THEN CAST(txn_date AS VARCHAR)
                        ELSE token END, '')), '+')) AS refs
         FROM components JOIN changes USING (source_type, type_key, exact_key, wildcard_key)
     )
SELECT patch_id, CASE WHEN b.rule_id IS NULL THEN 'no_rule' WHEN a.was_applied THEN 'applied' ELSE 'guard_failed' END
           AS outcome,
       count(*) FILTER (refs[1] IS DISTINCT FROM refs[2]) AS rekeyed_count,
       count(*) FILTER (buckets[1] IS DISTINCT FROM buckets[2]) AS rebucketed_count,
       sum(IF(buckets[1] IS DISTINCT FROM buckets[2], amount, 0))::DECIMAL(28, 2) AS rebucketed_amount
FROM patches p
LEFT JOIN step_rules b ON (b.step, b.source_type, b.source_line) = (p.step - 1, p.source_type, p.source_line)
LEFT JOIN patch_steps a ON (a.step, a.source_type, a.source_line) = (p.step, p.source_type, p.source_line)
LEFT JOIN compared c ON c.step = p.step
GROUP BY ALL
