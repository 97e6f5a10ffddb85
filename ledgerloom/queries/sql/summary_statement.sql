SELECT line_no, line_label, section_name, is_subtotal,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS payments, coalesce(sum(settled), 0)::DECIMAL(28, 2) AS settlements,
       (payments - settlements)::DECIMAL(28, 2) AS difference
FROM statement_layout LEFT JOIN shown USING (line_no)
GROUP BY line_no, line_label, section_name, is_subtotal
