WITH payment_rows AS (SELECT *, NULL::TIMESTAMP AS received_at FROM scan_payments),
     settlement_rows AS (SELECT *, NULL::TIMESTAMP AS received_at FROM scan_settlements)
FROM (${reconcile})
