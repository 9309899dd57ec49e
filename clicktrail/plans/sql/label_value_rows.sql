-- Label and value columns of the chart table as text.
SELECT id, CAST(area_name AS VARCHAR) AS label, CAST(box_office AS VARCHAR) AS value FROM movie_area
