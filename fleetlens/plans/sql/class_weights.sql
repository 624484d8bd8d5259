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
e AS (
  SELECT reading_id, fault_flag, temperature_c, vibration_mms, pressure_bar, current_a, cycle_time_s, output_rate_uph, md5('42:' || CAST(reading_id AS VARCHAR)) AS h FROM r
  WHERE fault_flag IS NOT NULL AND temperature_c IS NOT NULL AND vibration_mms IS NOT NULL AND pressure_bar IS NOT NULL AND current_a IS NOT NULL AND cycle_time_s IS NOT NULL AND output_rate_uph IS NOT NULL
),
lc AS (SELECT fault_flag, count(*) AS nl FROM e GROUP BY fault_flag),
tot AS (SELECT sum(nl) AS n, CAST((sum(nl) * 1 + 4) // 5 AS BIGINT) AS t FROM lc),
q AS (SELECT lc.fault_flag, lc.nl, tot.n, tot.t, (tot.t * lc.nl) // tot.n AS fl, (tot.t * lc.nl) % tot.n AS rem FROM lc, tot),
seat AS (
  SELECT fault_flag, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, fault_flag DESC) <= t - sum(fl) OVER () THEN 1 ELSE 0 END AS seats FROM q
),
sp AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.fault_flag ORDER BY h, reading_id) - 1 < seat.seats AS is_test
  FROM e JOIN seat ON e.fault_flag = seat.fault_flag
),
tr AS (SELECT CAST(fault_flag AS INTEGER) AS label, count(*) AS n FROM sp WHERE NOT is_test GROUP BY fault_flag)
SELECT label, CAST(n AS BIGINT) AS n, sum(n) OVER () / (2.0 * n) AS balanced_weight, CASE WHEN label = 1 THEN 10.0 ELSE 1.0 END AS boost_weight FROM tr
