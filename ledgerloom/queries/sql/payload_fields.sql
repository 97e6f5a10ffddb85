SELECT source_type, header_name,
       list_contains(IF(source_type = 'payment',
           ['date/time', 'settlement ID', 'type', 'order ID', 'sku', 'description', 'quantity', 'marketplace',
            'fulfilment', 'order city', 'order state', 'order postal', 'product sales', 'shipping credits',
            'gift wrap credits', 'promotional rebates', 'sales tax collected', 'low value goods', 'selling fees',
            'fulfilment by marketplace fees', 'other transaction fees', 'other', 'total', 'Transaction status',
            'Transaction Release Date'],
           ['settlement-id', 'total-amount', 'transaction-type', 'order-id', 'merchant-order-id', 'shipment-id',
            'amount-type', 'amount-description', 'amount', 'posted-date', 'posted-date-time', 'sku']),
           header_name) AS is_known,
       count(DISTINCT source_file) AS file_count, count(*) AS row_count, count(*) FILTER (cell <> '') AS filled_count
FROM (
    SELECT source_type, source_file, unnest(map_keys(payload)) AS header_name, unnest(map_values(payload)) AS cell
    FROM report_records WHERE is_kept
)
GROUP BY source_type, header_name
