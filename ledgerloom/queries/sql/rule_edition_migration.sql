WITH next_edition AS (WITH rules AS (FROM load_rule_files) FROM (${ledger}))
SELECT source_type, coalesce(b.summary_field, '') AS bucket_before, coalesce(a.summary_field, '') AS bucket_after,
       count(*) AS component_count, count(*) FILTER (b.record_ref IS DISTINCT FROM a.record_ref) AS rekeyed_count,
       sum(b.amount)::DECIMAL(28, 2) AS net_amount
FROM build_ledger b JOIN next_edition a USING (source_type, source_file, source_line, component_ordinal)
WHERE b.amount <> 0
  AND (b.record_ref IS DISTINCT FROM a.record_ref OR b.summary_field IS DISTINCT FROM a.summary_field)
GROUP BY ALL
