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
s AS (
  SELECT reading_id, fault_probability AS p FROM prediction_log
  WHERE model_version = 'fm-2024.04' AND fault_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY scored_at) = 1
),
sr AS (SELECT s.p, r.* FROM s JOIN r ON s.reading_id = r.reading_id),
dec AS (
  SELECT sr.*, CASE WHEN (coalesce(temperature_c > 110, false) OR coalesce(vibration_mms > 4.5, false) OR coalesce(pressure_bar < 2, false) OR coalesce(current_a > 25, false) OR coalesce(output_rate_uph < 40, false)) AND p < 0.5 THEN 0.65 ELSE p END AS final_probability FROM sr
)
SELECT reading_id, p AS model_probability, final_probability, CAST(final_probability >= 0.5 AS INTEGER) AS fault_predicted FROM dec
