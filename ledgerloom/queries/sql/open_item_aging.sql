WITH aged AS (
    SELECT record_ref, status, sum(amount) AS open_amount, (SELECT max(txn_date) FROM ledger) - min(txn_date) AS age
    FROM routed JOIN reconcile USING (record_ref) WHERE status <> 'reconciled' GROUP BY record_ref, status
)
SELECT status,
       CASE WHEN age IS NULL THEN 'undated' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_band,
       count(*) AS key_count, sum(open_amount)::DECIMAL(28, 2) AS net_amount,
       sum(abs(open_amount))::DECIMAL(28, 2) AS absolute_amount
FROM aged GROUP BY ALL
