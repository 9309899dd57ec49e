-- Area-tagged actions paired with the listings of the clicked product.
SELECT a.seq, c.area_name, p.product_id, p.product_name, p.extend_info
FROM user_actions a JOIN city_areas c ON a.city_id = c.city_id
JOIN products p ON a.click_product_id = p.product_id
