SELECT p.settlement_id AS announced_in, s.settlement_id AS posted_in, count(*) AS key_count,
       sum(payment_amount)::DECIMAL(28, 2) AS payment_amount,
       sum(settlement_amount)::DECIMAL(28, 2) AS settlement_amount
FROM reconcile r
JOIN representatives p ON p.record_ref = r.record_ref AND p.source_type = 'payment'
JOIN representatives s ON s.record_ref = r.record_ref AND s.source_type = 'settlement'
WHERE status = 'reconciled' AND p.settlement_id <> s.settlement_id
GROUP BY ALL
