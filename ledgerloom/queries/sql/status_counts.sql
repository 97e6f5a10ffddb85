SELECT count(*) FILTER (status = 'reconciled') AS reconciled,
       count(*) FILTER (status = 'unreconciled_payment') AS unreconciled_payment,
       count(*) FILTER (status = 'unreconciled_settlement') AS unreconciled_settlement
FROM reconcile
