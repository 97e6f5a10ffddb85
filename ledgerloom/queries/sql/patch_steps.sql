-- The whole rule table after each patch in turn; step 0 is the stored table.
WITH RECURSIVE patches AS (SELECT *, row_number() OVER (ORDER BY patch_id) AS step FROM rule_patches),
steps AS (
    SELECT 0::BIGINT AS step, false AS was_applied, false AS is_deleted, * FROM rules
    UNION ALL
    SELECT step, hit, hit AND patch_kind = 'delete', source_type, rule_id, source_line, transaction_type, exact_value,
           IF(hit, coalesce(new_wildcard, wildcard_value), wildcard_value),
           IF(hit, coalesce(new_template, record_ref_template), record_ref_template),
           IF(hit, coalesce(new_positive, summary_field_positive), summary_field_positive),
           IF(hit, coalesce(new_negative, summary_field_negative), summary_field_negative)
    FROM (
        SELECT r.* EXCLUDE (step), p.* EXCLUDE (source_type, source_line),
               p.source_type = r.source_type AND p.source_line = r.source_line
               AND coalesce(expect_type = transaction_type, true) AND coalesce(expect_exact = exact_value, true)
               AND coalesce(expect_wildcard = wildcard_value, true)
               AND coalesce(expect_positive = summary_field_positive, true) AS hit
        FROM steps r JOIN patches p ON p.step = r.step + 1 WHERE NOT is_deleted
    )
)
FROM steps
