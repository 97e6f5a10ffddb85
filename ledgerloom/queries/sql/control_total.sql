WITH cells AS (
    SELECT settlement_id, IF(regexp_matches(total_amount, '[^\t-\r\x85\pZ]'), total_amount, NULL) AS raw_amount
    FROM settlement_rows WHERE settlement_id <> ''
), declared AS (
    SELECT settlement_id, count(amount) AS control_rows, sum(amount)::DECIMAL(28, 2) AS declared_total
    FROM cells LEFT JOIN (${money_values}) USING (raw_amount) GROUP BY ALL
), lines AS (SELECT settlement_id, sum(amount) AS line_sum FROM ledger WHERE source_type = 'settlement' GROUP BY ALL),
   subtotals AS (SELECT settlement_id, sum(settled) AS subtotal_sum FROM shown WHERE in_subtotal GROUP BY ALL)
SELECT settlement_id, control_rows, declared_total, coalesce(line_sum, 0)::DECIMAL(28, 2) AS line_total,
       coalesce(subtotal_sum, 0)::DECIMAL(28, 2) AS statement_total,
       (line_total - declared_total)::DECIMAL(28, 2) AS line_gap,
       (statement_total - declared_total)::DECIMAL(28, 2) AS statement_gap,
       coalesce(line_gap = 0 AND statement_gap = 0, false) AS ties_out
FROM declared LEFT JOIN lines USING (settlement_id) LEFT JOIN subtotals USING (settlement_id)
