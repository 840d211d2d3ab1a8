SELECT order_id, 'ORD-' || format('{:0>10}', order_id::VARCHAR) AS order_number,
    if(order_id > 0, (order_id - 1) // 25000 + 1, order_id // 25000) AS batch_no
FROM shop_orders
