-- Every row of both reports with its place among the rows that have the same cells.
WITH all_rows AS (
    SELECT 'payment' AS source_type, source_file, source_line, received_at,
           [*COLUMNS(* EXCLUDE (source_file, source_line, received_at))] AS cells
    FROM payment_rows
    UNION ALL
    SELECT 'settlement', source_file, source_line, received_at,
           [*COLUMNS(* EXCLUDE (source_file, source_line, received_at))]
    FROM settlement_rows
)
SELECT source_type, source_file, source_line, row_number() OVER arrival AS copy_no,
       first(source_file) OVER arrival AS first_file, count(*) OVER copies AS copy_count,
       count(DISTINCT source_file) OVER copies AS file_count
FROM all_rows
WINDOW copies AS (PARTITION BY source_type, cells),
       arrival AS (PARTITION BY source_type, cells ORDER BY received_at, source_file, source_line)
