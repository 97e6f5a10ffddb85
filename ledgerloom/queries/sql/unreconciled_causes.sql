SELECT cause, count(record_ref) AS key_count, coalesce(sum(payment_amount), 0)::DECIMAL(28, 2) AS payment_amount
FROM (VALUES ('deferred'), ('settlement_not_supplied'), ('unexplained')) c(cause)
LEFT JOIN key_classes USING (cause) GROUP BY cause
