SELECT machine_name, CAST(row_number() OVER (ORDER BY machine_name COLLATE C) AS INTEGER) AS position
FROM (SELECT DISTINCT machine_name FROM sensor_readings WHERE machine_name IS NOT NULL)
