-- The UTC time of every readable text in the payments' two time columns.
WITH pieces AS (
    SELECT time_text, list_filter(regexp_split_to_array(time_text, '[\t-\r\x85\pZ]+'), lambda x: x <> '') AS p
    FROM (SELECT date_time AS time_text FROM payment_rows UNION SELECT release_date FROM payment_rows)
), numbers AS (
    SELECT time_text, TRY_CAST(p[1] AS BIGINT) AS d, TRY_CAST(p[3] AS BIGINT) AS y,
           list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                          'september', 'october', 'november', 'december'], lower(p[2])) AS m,
           TRY_CAST(string_split(p[4], ':') AS BIGINT[]) AS clock,
           lower(p[5]) = 'pm' AS is_pm, TRY_CAST(p[6][4:] AS BIGINT) AS ahead
    FROM pieces
    WHERE regexp_full_match(
        array_to_string(p, ' '), '[+-]?\d+ [A-Za-z]+ [+-]?\d+ [+-]?\d+:[+-]?\d+:[+-]?\d+ [aApP][mM] GMT[+-]?\d+')
), converted AS (
    SELECT time_text, TRY(
        TIMESTAMP '2000-01-01' + to_months(CAST((y - 2000) * 12 + m - 1 AS INTEGER)) + to_days(CAST(d - 1 AS INTEGER))
        + to_hours(CASE WHEN clock[1] = 12 THEN IF(is_pm, 12, 0) ELSE clock[1] + IF(is_pm, 12, 0) END - ahead)
        + to_minutes(clock[2]) + to_seconds(clock[3])) AS utc
    FROM numbers
)
SELECT * FROM converted WHERE year(utc) BETWEEN 1 AND 9999
