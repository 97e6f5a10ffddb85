-- Reconciles all rows anew at every close.
WITH closes AS (
    SELECT CAST(date_trunc('month', received_at) AS DATE) AS close_month FROM payment_rows
    UNION SELECT CAST(date_trunc('month', received_at) AS DATE) FROM settlement_rows
), closed AS (
    SELECT close_month, record_ref,
           CASE WHEN count(settled) = 0 THEN 'unreconciled_payment' WHEN count(paid) = 0 THEN 'unreconciled_settlement'
                ELSE 'reconciled' END AS status,
           CAST(coalesce(sum(paid) FILTER (received_at >= close_month), 0) AS DECIMAL(28, 2)) AS payments_received,
           CAST(coalesce(sum(settled) FILTER (received_at >= close_month), 0) AS DECIMAL(28, 2)) AS settlements_received,
           CAST(sum(coalesce(paid, -settled)) AS DECIMAL(28, 2)) AS closing_difference,
           count(settled) = 0 OR count(paid) = 0 OR sum(paid) != sum(settled) AS is_open
    FROM closes JOIN routed ON received_at < close_month + INTERVAL 1 MONTH GROUP BY close_month, record_ref
), compared AS (
    SELECT *, lag(is_open) OVER w AS was_open, coalesce(lag(closing_difference) OVER w, 0) AS opening_difference
    FROM closed WINDOW w AS (PARTITION BY record_ref ORDER BY close_month)
)
SELECT close_month, record_ref,
       CASE WHEN was_open THEN IF(is_open, 'carried', 'cleared') WHEN NOT was_open THEN 'reopened' ELSE 'new' END
           AS movement,
       status, opening_difference, payments_received, settlements_received, closing_difference,
       max(IF(was_open, NULL, close_month)) OVER (PARTITION BY record_ref ORDER BY close_month) AS open_since
FROM compared WHERE is_open OR was_open
