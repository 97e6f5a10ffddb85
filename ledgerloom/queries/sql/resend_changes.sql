WITH all_rows AS (
    SELECT 'payment' AS source_type, source_file, source_line,
           [*COLUMNS(* EXCLUDE (source_file, source_line, received_at))] AS cells
    FROM payment_rows
    UNION ALL
    SELECT 'settlement', source_file, source_line, [*COLUMNS(* EXCLUDE (source_file, source_line, received_at))]
    FROM settlement_rows
), numbered AS (
    SELECT source_type, source_file AS file_name, cells, amount,
           row_number() OVER (PARTITION BY source_type, source_file, cells) AS copy_no
    FROM all_rows
    LEFT JOIN (FROM money_cells WHERE field_name IN ('total', 'amount')) USING (source_type, source_file, source_line)
), earlier AS (FROM superseded JOIN numbered USING (source_type) WHERE file_name = source_file),
   later AS (FROM superseded JOIN numbered USING (source_type) WHERE file_name = resent_file)
SELECT source_type, source_file, resent_file, count(e.file_name || l.file_name) AS kept_rows,
       count(*) FILTER (l.file_name IS NULL) AS withdrawn_rows, count(*) FILTER (e.file_name IS NULL) AS added_rows,
       coalesce(sum(e.amount) FILTER (l.file_name IS NULL), 0)::DECIMAL(28, 2) AS withdrawn_amount,
       coalesce(sum(l.amount) FILTER (e.file_name IS NULL), 0)::DECIMAL(28, 2) AS added_amount
FROM earlier e FULL JOIN later l USING (source_type, source_file, resent_file, cells, copy_no)
GROUP BY ALL
