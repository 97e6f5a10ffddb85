WITH patched AS (WITH rules AS (FROM patch_rules) FROM (${summary_statement}))
SELECT line_no, b.line_label, b.payments AS payments_before, a.payments AS payments_after,
       (a.payments - b.payments)::DECIMAL(28, 2) AS payments_change,
       b.settlements AS settlements_before, a.settlements AS settlements_after,
       (a.settlements - b.settlements)::DECIMAL(28, 2) AS settlements_change,
       payments_change <> 0 OR settlements_change <> 0 AS is_changed
FROM summary_statement b JOIN patched a USING (line_no)
