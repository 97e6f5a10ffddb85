-- The numbered records of a table named files, as lists of cells.
WITH patterns AS (
    SELECT *, '"(?:[^"]|""|"[^"' || separator || '\n])*"?|[^' || separator || '\n]*' AS cell FROM files
), records AS (
    SELECT source_type, source_file, separator, cell, list_filter(regexp_extract_all(
               replace(regexp_replace(file_text, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)),
               '(?:' || cell || ')(?:' || separator || '(?:' || cell || '))*'), lambda r: r <> '') AS found
    FROM patterns
), numbered AS (
    SELECT * EXCLUDE (found), unnest(found) AS record, generate_subscripts(found, 1) AS source_line FROM records
)
SELECT source_type, source_file, source_line,
       list_transform(regexp_extract_all(separator || record, separator || '(' || cell || ')', 1), lambda c:
           IF(c[1] = '"', replace(regexp_extract(c, '^"((?:[^"]|""|"[^"])*)', 1), '""', '"'), c)) AS cells
FROM numbered
