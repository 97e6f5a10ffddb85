WITH gaps AS (SELECT line_no, cause, coalesce(paid, -settled) AS gap FROM shown JOIN key_classes USING (record_ref))
SELECT line_no, line_label, coalesce(sum(gap), 0)::DECIMAL(28, 2) AS difference,
       sum(IF(cause = 'deferred', gap, 0))::DECIMAL(28, 2) AS deferred,
       sum(IF(cause = 'settlement_not_supplied', gap, 0))::DECIMAL(28, 2) AS settlement_not_supplied,
       sum(IF(cause = 'unexplained', gap, 0))::DECIMAL(28, 2) AS unexplained,
       sum(IF(cause = 'settlement_only', gap, 0))::DECIMAL(28, 2) AS settlement_only,
       sum(IF(cause = 'rebucketed', gap, 0))::DECIMAL(28, 2) AS rebucketed,
       sum(IF(cause = 'amount_mismatch', gap, 0))::DECIMAL(28, 2) AS amount_mismatch
FROM statement_layout LEFT JOIN gaps USING (line_no) GROUP BY ALL
