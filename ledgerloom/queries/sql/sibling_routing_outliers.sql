WITH members AS (
    SELECT *, left(wildcard_value, greatest(strpos(wildcard_value, '_-_') - 1, 0)) AS raw_text
    FROM keyed_rules WHERE summary_field_positive <> '' OR summary_field_negative <> ''
), texts AS (FROM members),
families AS (
    SELECT members.*, [source_type, type_key, exact_key, canonical_key] AS family,
           count(*) OVER (PARTITION BY family) AS family_size
    FROM members JOIN (${spelling_keys}) USING (raw_text)
), usual AS (
    SELECT family, summary_field_positive AS usual_positive, summary_field_negative AS usual_negative
    FROM families GROUP BY ALL HAVING 2 * count(*) > max(family_size)
)
SELECT source_type, rule_id, summary_field_positive, summary_field_negative, usual_positive, usual_negative,
       family_size, component_count, net_amount
FROM families JOIN usual USING (family) JOIN rule_usage USING (source_type, rule_id)
WHERE summary_field_positive <> usual_positive OR summary_field_negative <> usual_negative
