WITH cells AS (
    SELECT source_file, total_amount AS raw_amount
    FROM settlement_rows WHERE regexp_matches(total_amount, '[^\t-\r\x85\pZ]')
), declared AS (
    SELECT 'settlement' AS source_type, source_file, sum(amount) AS declared_total
    FROM cells JOIN (${money_values}) USING (raw_amount) GROUP BY ALL
), checksums AS (
    SELECT *, count(*) FILTER (amount IS NULL) OVER checked AS bad_cells,
           bool_or(field_name = 'total') OVER checked AS has_total,
           max(amount) FILTER (field_name = 'total') OVER checked AS stated_total,
           coalesce(sum(amount) FILTER (field_name <> 'total') OVER checked, 0) AS parts
    FROM money_cells LEFT JOIN declared USING (source_type, source_file)
    WINDOW checked AS (PARTITION BY source_type, source_file, IF(source_type = 'payment', source_line, 0))
)
SELECT source_type, source_file, source_line, field_name, raw_amount,
       CASE WHEN bad_cells > 1 THEN NULL WHEN field_name = 'total' THEN parts
            ELSE IF(has_total, stated_total, declared_total) - parts END::DECIMAL(28, 2) AS implied_amount
FROM checksums WHERE amount IS NULL
