SELECT * FROM sensor_readings QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
