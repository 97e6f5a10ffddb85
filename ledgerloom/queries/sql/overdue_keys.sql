SELECT record_ref, min(source_type) AS first_side, opened_at, sum(amount)::DECIMAL(28, 2) AS open_amount
FROM (SELECT *, min(received_at) OVER (PARTITION BY record_ref) AS opened_at FROM routed)
WHERE received_at <= opened_at + INTERVAL 30 DAY
  AND opened_at + INTERVAL 30 DAY < (
      SELECT max(received_at) FROM (SELECT received_at FROM payment_rows UNION SELECT received_at FROM settlement_rows))
GROUP BY record_ref, opened_at HAVING count(DISTINCT source_type) = 1
