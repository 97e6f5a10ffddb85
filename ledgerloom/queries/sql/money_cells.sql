-- Every money cell of both reports with its value.
WITH cells AS (
    SELECT 'payment' AS source_type, source_file, source_line,
           unnest(['product_sales', 'shipping_credits', 'gift_wrap_credits', 'promotional_rebates',
                   'sales_tax_collected', 'low_value_goods', 'selling_fees', 'fba_fees',
                   'other_transaction_fees', 'other', 'total']) AS field_name,
           CAST(unnest(range(11)) AS INTEGER) AS component_ordinal,
           unnest([product_sales, shipping_credits, gift_wrap_credits, promotional_rebates,
                   sales_tax_collected, low_value_goods, selling_fees, fba_fees,
                   other_transaction_fees, other, total]) AS raw_amount
    FROM payment_rows
    UNION ALL
    SELECT 'settlement', source_file, source_line, 'amount', 0, coalesce(amount, '') FROM settlement_rows
)
SELECT cells.*, v.amount FROM cells JOIN (${money_values}) v USING (raw_amount)
