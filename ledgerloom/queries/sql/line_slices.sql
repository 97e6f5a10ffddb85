-- One row each time a statement line, subtotals included, shows one sign of a bucket.
WITH ordinary AS (
    SELECT line_no, section_name, unnest(net_buckets || positive_buckets) AS summary_field, 1 AS amount_sign
    FROM statement_layout WHERE NOT is_subtotal
    UNION ALL
    SELECT line_no, section_name, unnest(net_buckets || negative_buckets), -1
    FROM statement_layout WHERE NOT is_subtotal
)
SELECT line_no, summary_field, amount_sign, false AS in_subtotal FROM ordinary
UNION ALL
SELECT s.line_no, summary_field, amount_sign, true
FROM ordinary JOIN statement_layout s USING (section_name) WHERE s.is_subtotal
