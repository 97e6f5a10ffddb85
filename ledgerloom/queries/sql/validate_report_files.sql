WITH payment_rows AS (FROM scan_payments),
     settlement_rows AS (FROM scan_settlements),
     files AS (SELECT *, IF(source_type = 'payment', ',', chr(9)) AS separator FROM report_files),
     headed AS (SELECT source_file FROM (${file_records}) WHERE source_type = 'settlement' OR cells[1] = 'date/time'),
     counts AS (
         SELECT source_file, count(*) FILTER (is_kept) AS kept, count(*) FILTER (is_short) AS short
         FROM report_records GROUP BY ALL
     ), bad AS (
         SELECT source_file, count(*) AS n, min(source_line) AS first_bad_line,
                first(field_name ORDER BY source_line, component_ordinal) AS first_bad_field
         FROM (${money_cells}) WHERE amount IS NULL GROUP BY ALL
     )
SELECT source_file, source_type,
       CASE WHEN source_file NOT IN (FROM headed) THEN 'no_header'
            WHEN n > 0 THEN 'bad_amount' ELSE 'ok' END AS verdict,
       coalesce(kept, 0) AS data_rows, coalesce(short, 0) AS short_rows, coalesce(n, 0) AS bad_amounts,
       first_bad_line, first_bad_field
FROM report_files LEFT JOIN counts USING (source_file) LEFT JOIN bad USING (source_file)
