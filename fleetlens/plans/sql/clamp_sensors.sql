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
SELECT reading_id,
  CASE WHEN temperature_c IS NOT NULL THEN least(greatest(temperature_c, 20), 200) END AS temperature_c,
  CASE WHEN vibration_mms IS NOT NULL THEN least(greatest(vibration_mms, 0.1), 30) END AS vibration_mms,
  CASE WHEN pressure_bar IS NOT NULL THEN least(greatest(pressure_bar, 0.5), 20) END AS pressure_bar,
  CASE WHEN current_a IS NOT NULL THEN least(greatest(current_a, 1), 60) END AS current_a,
  CASE WHEN cycle_time_s IS NOT NULL THEN least(greatest(cycle_time_s, 0.5), 30) END AS cycle_time_s,
  CASE WHEN output_rate_uph IS NOT NULL THEN least(greatest(output_rate_uph, 5), 300) END AS output_rate_uph
FROM r
