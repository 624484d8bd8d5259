"""A summary per machine and day that is kept current, so that trends and totals need no scan of all readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators import fleet
from fleetlens.schema import READINGS_SCHEMA
from fleetlens.session import materialize
from fleetlens.sources.day_tables import DAY, DayTable

_MEANS = ("avg_temp", "avg_vibration", "avg_output")
_COUNTS = ("n_readings", "total_records", "fault_count", *(f"{m}__n" for m in _MEANS))
_SUMS_SCHEMA = T.StructType([
    T.StructField("machine_name", T.StringType()),
    *(T.StructField(c, T.LongType()) for c in _COUNTS),
    *(T.StructField(f"{m}__sum", T.DecimalType(38, 18)) for m in _MEANS),
])


class DailySummary:
    """Exact sums for each machine and day under ``root``, beside the readings that they count.

    A refresh works out only the days that new readings fall on, from the readings of these days.  The
    sums are written before the new readings are added, so a refresh that was cut off can be run again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.readings = DayTable(spark, f"{root.rstrip('/')}/readings", READINGS_SCHEMA)
        self.sums = DayTable(spark, f"{root.rstrip('/')}/sums", _SUMS_SCHEMA)

    def _write_sums(self, readings: DataFrame) -> None:
        self.sums.write(fleet.machine_summary_sums(readings, by=(DAY,), more=(F.count("*").alias("n_readings"),)))

    def create(self, readings: DataFrame) -> DataFrame:
        """Write the summary of the given readings, each reading_id once."""
        self.readings.write(readings.limit(0).withColumn(DAY, F.to_date("timestamp")))
        self.sums.write(self.readings.spark.createDataFrame([], self.sums.stored_schema))
        return self.refresh(readings)

    def refresh(self, batch: DataFrame) -> DataFrame:
        """Bring the summary up to date with a batch of readings, known ones included."""
        new = materialize(self.readings.arrivals(batch))
        if not new.isEmpty():
            stored = self.readings.stored().join(new.select(DAY).distinct(), DAY, "left_semi")
            self._write_sums(stored.unionByName(new))
            self.readings.write(new, "append")
        return self.read()

    def read(self) -> DataFrame:
        """One row for each machine name and day with a reading, rounded as in the machine summary."""
        sums = self.sums.stored().withColumn("fault_count", F.coalesce("fault_count", F.lit(0)))
        return fleet.finish_machine_summary(sums.withColumnRenamed(DAY, "day"), by=("day", "n_readings"))

    def machine_summary(self) -> DataFrame:
        """The summary of each machine over all its days, from the stored sums alone."""
        return fleet.finish_machine_summary(fleet.merge_machine_sums(self.sums.read()))
