-- Line revenue per product id.
SELECT product_id, sum(line_total)::DOUBLE AS total_revenue FROM shop_order_items GROUP BY ALL
