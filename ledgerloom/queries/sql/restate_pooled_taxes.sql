WITH kinds(pool, kind) AS (
    VALUES ('sales_tax_collected', 'GOODSLEVY'), ('sales_tax_collected', 'DELIVERYLEVY'),
           ('sales_tax_collected', 'WRAPPINGLEVY'), ('sales_tax_collected', 'LEVYRELIEF'),
           ('low_value_goods', 'SMALLIMPORT_GOODS'), ('low_value_goods', 'SMALLIMPORT_DELIVERY')
), pooled AS (
    SELECT record_ref, amount_field, summary_field, paid, settled FROM routed
    WHERE amount_field IN (SELECT pool FROM kinds)
    UNION ALL
    SELECT record_ref, pool, summary_field, paid, settled FROM routed JOIN kinds ON kind = wildcard_key
    WHERE source_type = 'settlement'
), pools AS (
    SELECT record_ref, amount_field,
           CASE WHEN count(settled) = 0 THEN 'no_lines' WHEN sum(paid) = sum(settled) THEN 'tied' ELSE 'differs' END
               AS outcome
    FROM pooled GROUP BY record_ref, amount_field HAVING count(paid) > 0
)
SELECT record_ref, amount_field, summary_field, outcome,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS payment_amount,
       coalesce(sum(settled), 0)::DECIMAL(28, 2) AS settlement_amount,
       IF(outcome = 'tied', settlement_amount, payment_amount) AS restated_amount
FROM pooled JOIN pools USING (record_ref, amount_field) GROUP BY record_ref, amount_field, summary_field, outcome
