SELECT record_ref, status, order_id,
       EXISTS (FROM components c WHERE c.order_id = o.order_id AND c.source_type <> o.source_type)
           AS order_on_other_side
FROM open_items o
