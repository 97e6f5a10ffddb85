WITH fed AS (
    SELECT summary_field_positive AS summary_field, 1 AS amount_sign FROM rules WHERE summary_field_positive <> ''
    UNION SELECT summary_field_negative, -1 FROM rules WHERE summary_field_negative <> ''
)
SELECT IF(amount_sign = 1, 'unshown_positive', 'unshown_negative') AS gap_kind, summary_field AS subject,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS payment_amount,
       coalesce(sum(settled), 0)::DECIMAL(28, 2) AS settlement_amount
FROM (FROM fed ANTI JOIN line_slices USING (summary_field, amount_sign))
LEFT JOIN (SELECT *, sign(amount) AS amount_sign FROM routed) USING (summary_field, amount_sign)
GROUP BY ALL
UNION ALL
SELECT 'unfed_line', line_no::VARCHAR, 0, 0
FROM statement_layout
WHERE NOT is_subtotal AND line_no NOT IN (SELECT line_no FROM line_slices JOIN fed USING (summary_field, amount_sign))
