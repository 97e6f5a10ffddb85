-- The records after each report file's header, with their cells by header name.
WITH files AS (SELECT *, IF(source_type = 'payment', ',', chr(9)) AS separator FROM report_files),
     all_records AS (${file_records}),
     headers AS (
         SELECT source_file, min(source_line) AS header_line, arg_min(cells, source_line) AS names
         FROM all_records WHERE source_type = 'settlement' OR cells[1] = 'date/time' GROUP BY ALL
     ), named_cells AS (
         SELECT source_type, source_file, source_line, len(cells) < len(names) AS is_short,
                unnest(names) AS header_name, unnest(cells) AS cell, generate_subscripts(names, 1) AS place
         FROM all_records JOIN headers USING (source_file) WHERE source_line > header_line
     ), last_cells AS (
         SELECT * EXCLUDE (cell, place), arg_max(cell, place) AS last_present, arg_max_null(cell, place) AS last_named
         FROM named_cells WHERE header_name IS NOT NULL GROUP BY ALL
     )
SELECT source_type, source_file, source_line, is_short, source_type = 'settlement' OR NOT is_short AS is_kept,
       map_from_entries(list((header_name, last_named))) AS by_name,
       map_from_entries(list((header_name, last_present)) FILTER (last_present IS NOT NULL)) AS payload
FROM last_cells GROUP BY ALL
