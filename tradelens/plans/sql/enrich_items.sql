SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, product_category_name,
       product_category_name_english, product_category_name_enriched, product_weight_g, seller_state
FROM ei
