WITH every_line AS (
    SELECT settlement_id, unnest((SELECT list(line_no) FROM statement_layout)) AS line_no
    FROM (SELECT DISTINCT coalesce(settlement_id, '') AS settlement_id FROM routed)
)
SELECT e.settlement_id, e.line_no, line_label,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS payments, coalesce(sum(settled), 0)::DECIMAL(28, 2) AS settlements,
       (payments - settlements)::DECIMAL(28, 2) AS difference
FROM every_line e JOIN statement_layout USING (line_no)
LEFT JOIN shown s ON s.line_no = e.line_no AND coalesce(s.settlement_id, '') = e.settlement_id
GROUP BY e.settlement_id, e.line_no, line_label
