SELECT source_type, source_file, source_line, copy_count, file_count,
       ((copy_count - 1) * coalesce(amount, 0)::DECIMAL(28, 2))::DECIMAL(28, 2) AS excess_amount
FROM row_copies
LEFT JOIN (FROM money_cells WHERE field_name IN ('total', 'amount')) USING (source_type, source_file, source_line)
WHERE copy_no = 1 AND copy_count > 1
