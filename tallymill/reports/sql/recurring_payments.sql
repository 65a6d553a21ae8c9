SELECT * FROM standing_orders
