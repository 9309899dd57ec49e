-- Every action paired with the area rows of its city.
SELECT a.seq, a.city_id, a.click_product_id, c.area_name
FROM user_actions a JOIN city_areas c ON a.city_id = c.city_id
