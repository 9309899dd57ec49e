-- Tier letter of every distinct area name.
SELECT area_name,
       CASE WHEN area_name IN ('华北地区', '东北地区') THEN 'A'
            WHEN area_name IN ('华东地区', '华中地区') THEN 'B'
            WHEN area_name IN ('华南地区', '西南地区') THEN 'C'
            ELSE 'D' END AS area_level
FROM (SELECT DISTINCT area_name FROM city_areas) a
