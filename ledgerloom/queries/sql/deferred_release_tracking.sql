WITH events AS (
    SELECT *, IF(order_id <> '', [order_id, coalesce(sku, ''), coalesce(date_time, '')], NULL) AS event
    FROM payment_rows JOIN clean_release_times USING (source_file, source_line)
), releases AS (
    FROM events WHERE transaction_status = 'Released'
    QUALIFY row_number() OVER (PARTITION BY event ORDER BY received_at, source_file, source_line) = 1
)
SELECT d.source_file, d.source_line, m.amount AS held_amount, r.source_file IS NOT NULL AS is_released,
       r.source_file AS release_file, r.source_line AS release_line, r.txn_date AS released_on
FROM events d
LEFT JOIN (FROM money_cells WHERE field_name = 'total') m USING (source_file, source_line)
LEFT JOIN releases r USING (event)
WHERE d.transaction_status = 'Deferred'
