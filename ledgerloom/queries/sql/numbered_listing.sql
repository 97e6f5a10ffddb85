-- The three statuses happen to sort alphabetically in report order.
SELECT row_number() OVER (ORDER BY status, record_ref) AS listing_position, * FROM consolidated_listing
