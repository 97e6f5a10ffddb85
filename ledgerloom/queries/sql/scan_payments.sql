SELECT source_file, source_line, by_name['date/time'] AS date_time, by_name['settlement ID'] AS settlement_id,
       by_name['type'] AS transaction_type, by_name['order ID'] AS order_id, by_name['sku'] AS sku,
       by_name['description'] AS description, by_name['quantity'] AS quantity,
       by_name['marketplace'] AS marketplace, by_name['fulfilment'] AS fulfilment,
       by_name['order city'] AS order_city, by_name['order state'] AS order_state,
       by_name['order postal'] AS order_postal, by_name['product sales'] AS product_sales,
       by_name['shipping credits'] AS shipping_credits, by_name['gift wrap credits'] AS gift_wrap_credits,
       by_name['promotional rebates'] AS promotional_rebates, by_name['sales tax collected'] AS sales_tax_collected,
       by_name['low value goods'] AS low_value_goods, by_name['selling fees'] AS selling_fees,
       by_name['fulfilment by marketplace fees'] AS fba_fees,
       by_name['other transaction fees'] AS other_transaction_fees, by_name['other'] AS other,
       by_name['total'] AS total, by_name['Transaction status'] AS transaction_status,
       by_name['Transaction Release Date'] AS release_date
FROM report_records WHERE source_type = 'payment' AND is_kept
