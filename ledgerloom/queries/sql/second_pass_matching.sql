-- Lists all candidate pairs and goes down their ranking one at a time, in all pools side by side.
WITH RECURSIVE candidates AS (
    SELECT p.record_ref AS payment_ref, s.record_ref AS settlement_ref, p.open_amount::DECIMAL(28, 2) AS matched_amount,
           (s.txn_date - p.txn_date)::INTEGER AS day_gap, p.order_id IS NOT DISTINCT FROM s.order_id AS same_order,
           dense_rank() OVER (ORDER BY p.settlement_id, p.sku, p.open_amount) AS pool,
           row_number() OVER (
               PARTITION BY p.settlement_id, p.sku, p.open_amount
               ORDER BY same_order DESC, abs(day_gap), payment_ref, settlement_ref) AS place
    FROM open_items p JOIN open_items s USING (settlement_id, open_amount)
    WHERE p.source_type = 'payment' AND s.source_type = 'settlement' AND p.sku IS NOT DISTINCT FROM s.sku
      AND abs(day_gap) <= 3
), walk AS (
    SELECT pool, place, true AS is_accepted, [payment_ref, settlement_ref] AS taken FROM candidates WHERE place = 1
    UNION ALL
    SELECT c.pool, c.place, NOT list_has_any(taken, [payment_ref, settlement_ref]) AS is_free,
           IF(is_free, taken || [payment_ref, settlement_ref], taken)
    FROM walk w JOIN candidates c ON c.pool = w.pool AND c.place = w.place + 1
)
SELECT payment_ref, settlement_ref, matched_amount, day_gap, same_order
FROM candidates JOIN walk USING (pool, place) WHERE is_accepted
