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
SELECT strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp", CAST(machine_id AS VARCHAR) AS machine_id, machine_name,
  printf('%.2f', round_even(temperature_c, 2)) AS temperature_c, printf('%.3f', round_even(vibration_mms, 3)) AS vibration_mms, printf('%.3f', round_even(pressure_bar, 3)) AS pressure_bar, printf('%.3f', round_even(current_a, 3)) AS current_a, printf('%.3f', round_even(cycle_time_s, 3)) AS cycle_time_s, printf('%.2f', round_even(output_rate_uph, 2)) AS output_rate_uph,
  CAST(fault_code AS VARCHAR) AS fault_code, CAST(fault_flag AS VARCHAR) AS fault_flag
FROM r
