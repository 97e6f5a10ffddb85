WITH sums AS (
    SELECT IF(len(string_split(source_file, '_')) > 2, split_part(source_file, '_', 2), '') AS seller, settlement_id,
           min(txn_date) AS first_date, sum(amount) FILTER (source_type = 'settlement') AS net,
           sum(amount) FILTER (source_type = 'settlement' AND summary_field = 'holdback_opening') AS released,
           sum(amount) FILTER (source_type = 'settlement' AND summary_field = 'holdback_closing') AS taken,
           sum(amount) FILTER (amount_field = 'total' AND type_key = 'PAYOUT' AND wildcard_key[:8] = 'PAID_OUT') AS paid
    FROM ledger ANTI JOIN superseded USING (source_type, source_file) WHERE settlement_id IS NOT NULL GROUP BY ALL
), figures AS (
    SELECT seller, settlement_id, first_date, CAST(net AS DECIMAL(28, 2)) AS net_amount,
           CAST(coalesce(released, 0 * net) AS DECIMAL(28, 2)) AS holdback_released,
           CAST(coalesce(taken, 0 * net) AS DECIMAL(28, 2)) AS holdback_taken,
           CAST(coalesce(paid, 0) AS DECIMAL(28, 2)) AS paid_out
    FROM sums
)
SELECT seller, settlement_id, lag(settlement_id) OVER w AS previous_settlement, net_amount, holdback_released,
       holdback_taken, paid_out, CAST(holdback_released + lag(holdback_taken) OVER w AS DECIMAL(28, 2)) AS holdback_gap,
       CAST(paid_out + lag(net_amount * CAST(net_amount > 0 AS INTEGER)) OVER w AS DECIMAL(28, 2)) AS payout_gap
FROM figures WINDOW w AS (PARTITION BY seller ORDER BY first_date NULLS LAST, settlement_id)
