WITH c AS (
  SELECT "timestamp", machine_id,
    CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
    CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
    CASE WHEN isnan(operating_time) THEN NULL ELSE operating_time END AS operating_time,
    CASE WHEN isnan(output_rate) THEN NULL ELSE output_rate END AS output_rate,
    failure, fault_type
  FROM compact_readings
)
SELECT "timestamp", machine_id,
  CASE WHEN pressure + 0.000001 <> 0 THEN temperature / (pressure + 0.000001) END AS temp_press_ratio,
  CASE WHEN operating_time + 0.000001 <> 0 THEN output_rate / (operating_time + 0.000001) END AS efficiency
FROM c
