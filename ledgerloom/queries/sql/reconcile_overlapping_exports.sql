WITH kept AS (
    SELECT source_type, source_file, source_line FROM row_copies WHERE source_file = first_file
    EXCEPT SELECT 'payment', source_file, source_line FROM deferred_release_tracking WHERE is_released
), remaining AS (FROM ledger SEMI JOIN kept USING (source_type, source_file, source_line))
FROM (WITH ledger AS (FROM remaining) FROM (${reconcile}))
