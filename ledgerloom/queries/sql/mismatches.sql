SELECT record_ref, difference FROM reconcile WHERE status = 'reconciled' AND difference <> 0
