-- Every routed component, once for each time a statement line shows it.
SELECT s.line_no, s.in_subtotal, r.record_ref, r.settlement_id, r.paid, r.settled
FROM routed r JOIN line_slices s ON s.summary_field = r.summary_field AND s.amount_sign = sign(r.amount)
