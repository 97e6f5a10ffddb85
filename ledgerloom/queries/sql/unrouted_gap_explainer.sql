SELECT source_type, matched_rule_id AS rule_id, count(*) AS keys_explained,
       sum(unrouted)::DECIMAL(28, 2) AS unrouted_amount
FROM (
    SELECT record_ref, source_type, matched_rule_id, sum(amount) AS unrouted
    FROM ledger WHERE summary_field IS NULL GROUP BY ALL
) JOIN mismatches USING (record_ref)
WHERE unrouted = IF(source_type = 'payment', -difference, difference) GROUP BY ALL
