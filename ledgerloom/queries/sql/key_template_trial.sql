WITH candidates AS (
    SELECT unnest(['txn_ref', 'txn_ref+sku', 'txn_ref+sku+date', 'txn_ref+sku+settlement_id',
                   'txn_ref+sku+settlement_id+date']) AS candidate_template, unnest(range(5)) AS place
), trials AS (
    SELECT place, trial_ref, count(paid) AS p, count(settled) AS s, sum(coalesce(paid, -settled)) AS difference
    FROM (
        SELECT paid, settled, unnest(range(5)) AS place,
               unnest([concat(order_id), concat(order_id, '+', sku), concat(order_id, '+', sku, '+', txn_date),
                       concat(order_id, '+', sku, '+', settlement_id),
                       concat(order_id, '+', sku, '+', settlement_id, '+', txn_date)]) AS trial_ref
        FROM routed WHERE record_ref_template = 'txn_ref+sku+date'
    ) GROUP BY ALL
)
SELECT candidate_template, count(*) FILTER (p > 0 AND s > 0) AS reconciled,
       count(*) FILTER (s = 0) AS unreconciled_payment, count(*) FILTER (p = 0) AS unreconciled_settlement,
       count(*) FILTER (p > 0 AND s > 0 AND difference = 0) AS tied_keys,
       coalesce(sum(abs(difference)), 0)::DECIMAL(28, 2) AS absolute_gap
FROM candidates LEFT JOIN trials USING (place) GROUP BY ALL
