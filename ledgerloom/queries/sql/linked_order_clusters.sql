-- Hands every identifier's name on along the links for as long as it is the smaller one.
WITH RECURSIVE carried AS (
    SELECT *, list_filter(['order:' || order_id, 'shipment:' || shipment_id, 'merchant:' || merchant_order_id],
                          lambda id: id IS NOT NULL) AS ids
    FROM ledger
), links AS (
    SELECT ids[1] AS a, unnest(ids) AS b FROM carried UNION SELECT unnest(ids), ids[1] FROM carried
), reached AS (
    SELECT a AS node, a AS origin FROM links
    UNION SELECT b, origin FROM reached JOIN links ON a = node WHERE origin < b
), members AS (SELECT node, min(origin) AS cluster_id FROM reached GROUP BY node)
SELECT cluster_id, count(DISTINCT node) FILTER (node LIKE 'order:%') AS order_count,
       count(DISTINCT node) FILTER (node LIKE 'shipment:%') AS shipment_count,
       count(DISTINCT node) FILTER (node LIKE 'merchant:%') AS merchant_order_count,
       sum(IF(source_type = 'payment', amount, 0))::DECIMAL(28, 2) AS payment_amount,
       sum(IF(source_type = 'settlement', amount, 0))::DECIMAL(28, 2) AS settlement_amount,
       (payment_amount - settlement_amount)::DECIMAL(28, 2) AS difference
FROM members LEFT JOIN (FROM carried WHERE summary_field IS NOT NULL) ON ids[1] = node
GROUP BY cluster_id
