WITH sides AS (
    SELECT record_ref, min(first_at) AS opened_at, IF(count(*) = 2, max(first_at), NULL) AS reconciled_at
    FROM (SELECT record_ref, source_type, min(received_at) AS first_at FROM routed GROUP BY ALL) GROUP BY ALL
)
FROM reconcile JOIN sides USING (record_ref)
