WITH p AS (SELECT DISTINCT payload_id, gateway, payload FROM payloads),
j AS (SELECT payload_id, gateway, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN CAST(payload AS JSON) END AS js FROM p),
v AS (
  SELECT payload_id, gateway,
    js IS NULL OR json_type(js) = 'NULL' OR (json_type(js) = 'OBJECT' AND len(json_keys(js)) = 0)
      OR (json_type(js) = 'ARRAY' AND json_array_length(js) = 0) AS empty,
    list_filter([CASE WHEN json_type(js, '$.temperature_c') IS NULL THEN 'temperature_c' END, CASE WHEN json_type(js, '$.vibration_mms') IS NULL THEN 'vibration_mms' END, CASE WHEN json_type(js, '$.pressure_bar') IS NULL THEN 'pressure_bar' END, CASE WHEN json_type(js, '$.current_a') IS NULL THEN 'current_a' END, CASE WHEN json_type(js, '$.cycle_time_s') IS NULL THEN 'cycle_time_s' END, CASE WHEN json_type(js, '$.output_rate_uph') IS NULL THEN 'output_rate_uph' END], lambda x: x IS NOT NULL) AS missing,
    CASE json_type(js, '$.temperature_c') WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(js, '$.temperature_c')) AS DOUBLE) WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(js, '$.temperature_c') = 'true' THEN 1.0 ELSE 0.0 END WHEN 'DOUBLE' THEN CAST(json_extract(js, '$.temperature_c') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(js, '$.temperature_c') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(js, '$.temperature_c') AS DOUBLE) END AS x_temperature_c, CASE json_type(js, '$.vibration_mms') WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(js, '$.vibration_mms')) AS DOUBLE) WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(js, '$.vibration_mms') = 'true' THEN 1.0 ELSE 0.0 END WHEN 'DOUBLE' THEN CAST(json_extract(js, '$.vibration_mms') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(js, '$.vibration_mms') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(js, '$.vibration_mms') AS DOUBLE) END AS x_vibration_mms, CASE json_type(js, '$.pressure_bar') WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(js, '$.pressure_bar')) AS DOUBLE) WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(js, '$.pressure_bar') = 'true' THEN 1.0 ELSE 0.0 END WHEN 'DOUBLE' THEN CAST(json_extract(js, '$.pressure_bar') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(js, '$.pressure_bar') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(js, '$.pressure_bar') AS DOUBLE) END AS x_pressure_bar, CASE json_type(js, '$.current_a') WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(js, '$.current_a')) AS DOUBLE) WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(js, '$.current_a') = 'true' THEN 1.0 ELSE 0.0 END WHEN 'DOUBLE' THEN CAST(json_extract(js, '$.current_a') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(js, '$.current_a') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(js, '$.current_a') AS DOUBLE) END AS x_current_a, CASE json_type(js, '$.cycle_time_s') WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(js, '$.cycle_time_s')) AS DOUBLE) WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(js, '$.cycle_time_s') = 'true' THEN 1.0 ELSE 0.0 END WHEN 'DOUBLE' THEN CAST(json_extract(js, '$.cycle_time_s') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(js, '$.cycle_time_s') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(js, '$.cycle_time_s') AS DOUBLE) END AS x_cycle_time_s, CASE json_type(js, '$.output_rate_uph') WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string(js, '$.output_rate_uph')) AS DOUBLE) WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(js, '$.output_rate_uph') = 'true' THEN 1.0 ELSE 0.0 END WHEN 'DOUBLE' THEN CAST(json_extract(js, '$.output_rate_uph') AS DOUBLE) WHEN 'BIGINT' THEN CAST(json_extract(js, '$.output_rate_uph') AS DOUBLE) WHEN 'UBIGINT' THEN CAST(json_extract(js, '$.output_rate_uph') AS DOUBLE) END AS x_output_rate_uph
  FROM j
),
s AS (
  SELECT *, CASE WHEN empty THEN 'no_body' WHEN len(missing) > 0 THEN 'missing_fields'
    WHEN x_temperature_c IS NULL OR isnan(x_temperature_c) OR isinf(x_temperature_c) OR x_vibration_mms IS NULL OR isnan(x_vibration_mms) OR isinf(x_vibration_mms) OR x_pressure_bar IS NULL OR isnan(x_pressure_bar) OR isinf(x_pressure_bar) OR x_current_a IS NULL OR isnan(x_current_a) OR isinf(x_current_a) OR x_cycle_time_s IS NULL OR isnan(x_cycle_time_s) OR isinf(x_cycle_time_s) OR x_output_rate_uph IS NULL OR isnan(x_output_rate_uph) OR isinf(x_output_rate_uph) THEN 'invalid_value' ELSE 'ok' END AS status
  FROM v
)
SELECT payload_id, status, CASE WHEN status = 'missing_fields' THEN missing ELSE []::VARCHAR[] END AS missing_fields,
  CASE WHEN status = 'ok' THEN x_temperature_c END AS temperature_c, CASE WHEN status = 'ok' THEN x_vibration_mms END AS vibration_mms, CASE WHEN status = 'ok' THEN x_pressure_bar END AS pressure_bar, CASE WHEN status = 'ok' THEN x_current_a END AS current_a, CASE WHEN status = 'ok' THEN x_cycle_time_s END AS cycle_time_s, CASE WHEN status = 'ok' THEN x_output_rate_uph END AS output_rate_uph
FROM s
