-- The one-sided results, each with its representative on the side that is present.
SELECT p.*, status, payment_amount + settlement_amount AS open_amount
FROM reconcile r JOIN representatives p ON p.record_ref = r.record_ref AND status = 'unreconciled_' || source_type
