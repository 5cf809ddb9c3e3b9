-- Each line with its product and its order's return flag.
SELECT item_id, order_id, category, line_total, margin_pct, is_returned
FROM shop_order_items JOIN shop_products USING (product_id) JOIN shop_orders USING (order_id)
