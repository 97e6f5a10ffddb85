-- Every source row as it was delivered, with its cells joined by tabs.
WITH listed AS (
    SELECT 'payment' AS source_type, source_file, source_line,
           [*COLUMNS(* EXCLUDE (source_file, source_line, received_at))] AS cells
    FROM payment_rows
    UNION ALL
    SELECT 'settlement', source_file, source_line, [*COLUMNS(* EXCLUDE (source_file, source_line, received_at))]
    FROM settlement_rows
)
SELECT * EXCLUDE (cells), array_to_string(list_transform(cells, lambda c: coalesce(c, '')), chr(9)) AS raw_row
FROM listed
