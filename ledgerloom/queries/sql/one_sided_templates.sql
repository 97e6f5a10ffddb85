WITH lone AS (
    SELECT min(source_type) AS source_type, record_ref_template, count(*) AS rule_count
    FROM rules WHERE summary_field_positive <> '' OR summary_field_negative <> ''
    GROUP BY record_ref_template HAVING count(DISTINCT source_type) = 1
)
SELECT source_type, record_ref_template, rule_count, count(amount) AS routed_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS routed_amount,
       sum(IF(status <> 'reconciled', amount, 0))::DECIMAL(28, 2) AS stranded_amount
FROM lone LEFT JOIN routed USING (source_type, record_ref_template) LEFT JOIN reconcile USING (record_ref)
GROUP BY ALL
