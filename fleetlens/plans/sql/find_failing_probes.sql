WITH r AS (
  SELECT * FROM sensor_readings WHERE machine_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) = 1
),
v AS (
  SELECT machine_name, unnest([
    {'sensor': 'temperature_c', 'v': temperature_c, 'lo': 20.0, 'hi': 200.0},
    {'sensor': 'vibration_mms', 'v': vibration_mms, 'lo': 0.1, 'hi': 30.0},
    {'sensor': 'pressure_bar', 'v': pressure_bar, 'lo': 0.5, 'hi': 20.0},
    {'sensor': 'current_a', 'v': current_a, 'lo': 1.0, 'hi': 60.0},
    {'sensor': 'cycle_time_s', 'v': cycle_time_s, 'lo': 0.5, 'hi': 30.0},
    {'sensor': 'output_rate_uph', 'v': output_rate_uph, 'lo': 5.0, 'hi': 300.0}
  ], recursive := true) FROM r
)
SELECT machine_name, sensor, count(*) AS n_readings, count(*) FILTER (v IS NULL OR isnan(v)) AS n_missing,
  count(*) FILTER (NOT isnan(v) AND (v < lo OR v > hi)) AS n_implausible,
  100 * count(*) FILTER (v IS NULL OR isnan(v) OR v < lo OR v > hi) / count(*) AS bad_pct
FROM v GROUP BY machine_name, sensor
