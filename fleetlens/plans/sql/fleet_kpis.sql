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
k AS (SELECT count(*) AS n, sum(fault_flag) AS f, count(fault_flag) AS l, CAST(sum(CAST(output_rate_uph AS DECIMAL(38,10))) * 10000000000 AS HUGEINT) AS o_s, count(output_rate_uph) AS o_n FROM r)
SELECT CAST(n AS BIGINT) AS total_readings, CAST(f AS BIGINT) AS fault_count,
  CASE WHEN l > 0 THEN CAST((((CAST(f AS HUGEINT) * 1000) // (CAST(l AS HUGEINT))) + CASE WHEN 2 * ((CAST(f AS HUGEINT) * 1000) % (CAST(l AS HUGEINT))) > (CAST(l AS HUGEINT)) THEN 1 WHEN 2 * ((CAST(f AS HUGEINT) * 1000) % (CAST(l AS HUGEINT))) = (CAST(l AS HUGEINT)) THEN ((CAST(f AS HUGEINT) * 1000) // (CAST(l AS HUGEINT))) % 2 ELSE 0 END) AS DOUBLE) / 10.0 END AS fault_pct,
  CASE WHEN o_n > 0 THEN CAST((((o_s) // (CAST(o_n AS HUGEINT) * 10000000000)) + CASE WHEN 2 * ((o_s) % (CAST(o_n AS HUGEINT) * 10000000000)) > (CAST(o_n AS HUGEINT) * 10000000000) THEN 1 WHEN 2 * ((o_s) % (CAST(o_n AS HUGEINT) * 10000000000)) = (CAST(o_n AS HUGEINT) * 10000000000) THEN ((o_s) // (CAST(o_n AS HUGEINT) * 10000000000)) % 2 ELSE 0 END) AS DOUBLE) / 1.0 END AS mean_output
FROM k
