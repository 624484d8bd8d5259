SELECT CAST(row_number() OVER (ORDER BY "timestamp" NULLS LAST, machine_id NULLS LAST, temperature NULLS LAST, pressure NULLS LAST,
    operating_time NULLS LAST, output_rate NULLS LAST, failure NULLS LAST, fault_type NULLS LAST) - 1 AS BIGINT) AS row_index,
  "timestamp", machine_id,
  CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
  CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
  CASE WHEN isnan(operating_time) THEN NULL ELSE operating_time END AS operating_time,
  CASE WHEN isnan(output_rate) THEN NULL ELSE output_rate END AS output_rate,
  failure, fault_type
FROM compact_readings
