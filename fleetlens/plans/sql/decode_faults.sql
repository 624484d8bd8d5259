WITH r AS (
  SELECT reading_id, "timestamp", machine_id, machine_name,
    CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c,
    CASE WHEN isnan(vibration_mms) THEN NULL ELSE vibration_mms END AS vibration_mms,
    CASE WHEN isnan(pressure_bar) THEN NULL ELSE pressure_bar END AS pressure_bar,
    CASE WHEN isnan(current_a) THEN NULL ELSE current_a END AS current_a,
    CASE WHEN isnan(cycle_time_s) THEN NULL ELSE cycle_time_s END AS cycle_time_s,
    CASE WHEN isnan(output_rate_uph) THEN NULL ELSE output_rate_uph END AS output_rate_uph,
    fault_code, fault_flag, ingested_at
  FROM sensor_readings
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
)
SELECT r.reading_id, r.machine_name, r.fault_code, fc.fault_type
FROM r LEFT JOIN fault_codes fc ON r.fault_code = fc.fault_code
WHERE r.fault_flag = 1
