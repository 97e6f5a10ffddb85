SELECT settlement_id,
       row_number() OVER (PARTITION BY settlement_id ORDER BY abs(difference) DESC, record_ref)::INTEGER
           AS variance_rank,
       record_ref, status, difference,
       (sum(abs(difference)) OVER (PARTITION BY settlement_id))::DECIMAL(28, 2) AS settlement_absolute_gap
FROM consolidated_listing WHERE difference <> 0 QUALIFY variance_rank <= 10
