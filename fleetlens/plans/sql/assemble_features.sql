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
),
ft AS (
  SELECT reading_id, "timestamp", machine_id, machine_name, temperature_c, vibration_mms, pressure_bar, current_a, cycle_time_s, output_rate_uph, fault_code, fault_flag,
    CAST(row_number() OVER (ORDER BY "timestamp", reading_id) - 1 AS BIGINT) AS row_index,
    CASE WHEN vibration_mms + 0.000001 <> 0 THEN temperature_c / (vibration_mms + 0.000001) END AS temp_vib_ratio,
    current_a * pressure_bar AS power_approx,
    CASE WHEN cycle_time_s + 0.000001 <> 0 THEN output_rate_uph / (cycle_time_s + 0.000001) END AS efficiency_index,
    CASE WHEN machine_id IS NULL OR temperature_c IS NULL OR count(temperature_c) OVER w < 5
         OR stddev_samp(temperature_c) OVER w = 0 OR stddev_samp(temperature_c) OVER w IS NULL THEN 0.0
       ELSE (temperature_c - avg(temperature_c) OVER w) / stddev_samp(temperature_c) OVER w END AS temp_zscore,
    CASE WHEN machine_id IS NULL OR vibration_mms IS NULL OR count(vibration_mms) OVER w < 5
         OR stddev_samp(vibration_mms) OVER w = 0 OR stddev_samp(vibration_mms) OVER w IS NULL THEN 0.0
       ELSE (vibration_mms - avg(vibration_mms) OVER w) / stddev_samp(vibration_mms) OVER w END AS vib_zscore
  FROM r
  WINDOW w AS (PARTITION BY machine_id ORDER BY "timestamp", reading_id ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT reading_id, [temperature_c, vibration_mms, pressure_bar, current_a, cycle_time_s, output_rate_uph, temp_vib_ratio, power_approx, efficiency_index, temp_zscore, vib_zscore]::DOUBLE[] AS features, CAST(fault_flag AS INTEGER) AS label
FROM ft WHERE fault_flag IS NOT NULL AND temperature_c IS NOT NULL AND vibration_mms IS NOT NULL AND pressure_bar IS NOT NULL AND current_a IS NOT NULL AND cycle_time_s IS NOT NULL AND output_rate_uph IS NOT NULL AND temp_vib_ratio IS NOT NULL AND power_approx IS NOT NULL AND efficiency_index IS NOT NULL AND temp_zscore IS NOT NULL AND vib_zscore IS NOT NULL
