SELECT source_file, source_line, by_name['settlement-id'] AS settlement_id, by_name['total-amount'] AS total_amount,
       by_name['transaction-type'] AS transaction_type, by_name['order-id'] AS order_id,
       by_name['merchant-order-id'] AS merchant_order_id, by_name['shipment-id'] AS shipment_id,
       by_name['amount-type'] AS amount_type, by_name['amount-description'] AS amount_description,
       by_name['amount'] AS amount, by_name['posted-date'] AS posted_date,
       by_name['posted-date-time'] AS posted_date_time, by_name['sku'] AS sku
FROM report_records WHERE source_type = 'settlement'
