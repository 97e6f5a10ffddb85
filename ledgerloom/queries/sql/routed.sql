-- The components with a bucket, with their amount under the name of their side.
SELECT *, IF(source_type = 'payment', amount, NULL) AS paid, IF(source_type = 'settlement', amount, NULL) AS settled
FROM ledger WHERE summary_field IS NOT NULL
