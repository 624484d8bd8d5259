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
v AS (SELECT machine_name, fault_flag, temperature_c AS x FROM r WHERE machine_name IS NOT NULL AND fault_flag IS NOT NULL AND temperature_c IS NOT NULL),
q AS (SELECT machine_name, fault_flag, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.machine_name, CAST(f.fault_flag AS INTEGER) AS fault_flag, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
  min(CASE WHEN v.x >= f.lo THEN v.x END) AS lower_whisker,
  max(CASE WHEN v.x <= f.hi THEN v.x END) AS upper_whisker,
  CAST(count(CASE WHEN v.x < f.lo OR v.x > f.hi THEN 1 END) AS BIGINT) AS outliers
FROM f JOIN v ON f.machine_name = v.machine_name AND f.fault_flag = v.fault_flag
GROUP BY f.machine_name, f.fault_flag, f.n, f.q1, f.median, f.q3
