-- The chart table as two aligned arrays in id order.
SELECT coalesce(list(CAST(area_name AS VARCHAR) ORDER BY id), []) AS data1,
       coalesce(list(CAST(box_office AS VARCHAR) ORDER BY id), []) AS data2
FROM movie_area
