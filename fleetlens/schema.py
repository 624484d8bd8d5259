"""Declared schemas, column names and fixed thresholds of the two reading layouts.

The *full* layout carries six sensors with unit suffixes and an integer fault
code; the *compact* layout carries four sensors, a machine name as its id and
a fault name.  Both are read under these declared schemas, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The six full-layout sensors, in feature-vector order.
SENSORS = (
    "temperature_c",
    "vibration_mms",
    "pressure_bar",
    "current_a",
    "cycle_time_s",
    "output_rate_uph",
)

# Engineered full-layout features, in feature-vector order.
RATIO_FEATURES = ("temp_vib_ratio", "power_approx", "efficiency_index")
ZSCORE_FEATURES = ("temp_zscore", "vib_zscore")
FULL_FEATURES = SENSORS + RATIO_FEATURES + ZSCORE_FEATURES

# Compact layout: sensors and engineered features, in feature-vector order.
COMPACT_SENSORS = ("temperature", "pressure", "operating_time", "output_rate")
COMPACT_RATIO_FEATURES = ("temp_press_ratio", "efficiency")
COMPACT_FEATURES = COMPACT_SENSORS + COMPACT_RATIO_FEATURES

# Full-layout names renamed to compact names, with no unit conversion.
FULL_TO_COMPACT = {
    "temperature_c": "temperature",
    "pressure_bar": "pressure",
    "cycle_time_s": "operating_time",
    "output_rate_uph": "output_rate",
    "fault_flag": "failure",
}

# Guard added to ratio divisors.
RATIO_EPSILON = 1e-6

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("machine_id", T.LongType()),
        T.StructField("machine_name", T.StringType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("vibration_mms", T.DoubleType()),
        T.StructField("pressure_bar", T.DoubleType()),
        T.StructField("current_a", T.DoubleType()),
        T.StructField("cycle_time_s", T.DoubleType()),
        T.StructField("output_rate_uph", T.DoubleType()),
        T.StructField("fault_code", T.IntegerType()),
        T.StructField("fault_flag", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

COMPACT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("machine_id", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("operating_time", T.DoubleType()),
        T.StructField("output_rate", T.DoubleType()),
        T.StructField("failure", T.IntegerType()),
        T.StructField("fault_type", T.StringType()),
    ]
)

# Compact columns whose absence makes the layout unusable for training.
COMPACT_REQUIRED = ("temperature", "pressure", "operating_time", "output_rate", "failure")

PREDICTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("fault_probability", T.DoubleType()),
    ]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("gateway", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

MACHINES_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.LongType()),
        T.StructField("machine_name", T.StringType()),
        T.StructField("machine_type", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("installed_on", T.DateType()),
        T.StructField("rated_output_uph", T.DoubleType()),
        T.StructField("notes", T.StringType()),
    ]
)

FAULT_CODES_SCHEMA = T.StructType(
    [T.StructField("fault_code", T.IntegerType()), T.StructField("fault_type", T.StringType())]
)

REPAIR_ADVICE_SCHEMA = T.StructType(
    [
        T.StructField("fault_type", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("advice", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "sensor_readings": READINGS_SCHEMA,
    "compact_readings": COMPACT_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "machines": MACHINES_SCHEMA,
    "fault_codes": FAULT_CODES_SCHEMA,
    "repair_advice": REPAIR_ADVICE_SCHEMA,
}


@dataclass(frozen=True)
class SafetyRules:
    """Hard safety thresholds of the rule baseline; every comparison is strict."""

    max_temperature: float = 110.0
    max_vibration: float = 4.5
    min_pressure: float = 2.0
    max_current: float = 25.0
    min_output: float = 40.0


@dataclass(frozen=True)
class RiskTiers:
    """Probability tiers: HIGH above ``high``, MEDIUM above ``medium``, else LOW."""

    high: float = 0.7
    medium: float = 0.4


@dataclass(frozen=True)
class SensorRanges:
    """Plausible physical range of each full-layout sensor, ends included."""

    temperature_c: tuple[float, float] = (20.0, 200.0)
    vibration_mms: tuple[float, float] = (0.1, 30.0)
    pressure_bar: tuple[float, float] = (0.5, 20.0)
    current_a: tuple[float, float] = (1.0, 60.0)
    cycle_time_s: tuple[float, float] = (0.5, 30.0)
    output_rate_uph: tuple[float, float] = (5.0, 300.0)


# Fault names by code, as recorded by the gateways.
FAULT_NAMES = {0: "None", 1: "Overheating", 2: "Bearing Wear", 3: "Pressure Drop", 4: "Electrical Surge"}
UNKNOWN_ANOMALY = "Unknown Anomaly"
NO_FAULT = "None"
