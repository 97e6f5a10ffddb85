-- DuckDB's levenshtein counts bytes, so each character is first replaced by one byte: its place in the rule's alphabet.
WITH dead AS (
    SELECT *, list_distinct(string_split(wildcard_key, '')) AS alphabet
    FROM keyed_rules JOIN rule_usage USING (source_type, rule_id) WHERE NOT any_value AND component_count = 0
), wordings AS (
    SELECT d.source_type, rule_id, d.wildcard_key AS rule_key, l.wildcard_key AS nearest_key, alphabet,
           count(*) AS component_count, sum(amount)::DECIMAL(28, 2) AS net_amount
    FROM dead d JOIN ledger l USING (source_type, exact_key)
    WHERE (any_type OR d.type_key = l.type_key) AND coalesce(match_score, 0) IN (0, 2)
    GROUP BY ALL
), encoded AS (
    SELECT *, list_transform([rule_key, nearest_key], lambda wording: IF(wording = '', '', array_to_string(
        list_transform(string_split(wording, ''), lambda c: chr(coalesce(list_position(alphabet, c), 127))), ''
    ))) AS pair
    FROM wordings
)
SELECT source_type, rule_id, rule_key, nearest_key, levenshtein(pair[1], pair[2])::INTEGER AS edit_distance,
       component_count, net_amount
FROM encoded WHERE 2 * edit_distance <= length(rule_key)
QUALIFY row_number() OVER (
    PARTITION BY source_type, rule_id ORDER BY edit_distance, component_count DESC, nearest_key) = 1
