"""The feature table kept current: late readings correct the rolling scores that follow them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.features import ratio_features, rolling_zscores
from fleetlens.schema import FULL_FEATURES, READINGS_SCHEMA, SENSORS
from fleetlens.session import materialize
from fleetlens.sources.day_tables import DAY, DayTable
from fleetlens.sources.tables import unique_readings

_DERIVED = [T.StructField(f, T.DoubleType()) for f in FULL_FEATURES if f not in SENSORS]
FEATURE_TABLE_SCHEMA = T.StructType([*(f for f in READINGS_SCHEMA.fields if f.name != "ingested_at"), *_DERIVED])
_SCORES = ("temp_zscore", "vib_zscore")
#: Readings before each one that its rolling scores depend on.
BEFORE = 49


class FeatureTable(DayTable):
    """One row per reading with its ratio features and rolling z-scores, partitioned by day.

    A reading that arrives late falls between known ones, and changes the scores of
    the up to 49 readings of its machine that follow.  A refresh finds the days that hold
    these, and the days before with the readings that their scores depend on.  It reads those days of those
    machines only, and rewrites only the days in which a score or a reading is new.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, FEATURE_TABLE_SCHEMA)

    def create(self, readings: DataFrame) -> DataFrame:
        """Write the table of the given readings, each reading_id once."""
        self.write(rolling_zscores(ratio_features(unique_readings(readings))).withColumn(DAY, F.to_date("timestamp")))
        return self.read()

    def refresh(self, batch: DataFrame) -> DataFrame:
        """Bring the table up to date with a batch of readings, known ones included."""
        new = materialize(self.arrivals(batch).drop("ingested_at"))
        first, last = new.agg(F.min(DAY), F.max(DAY)).first()
        if first is None:
            return self.read()
        nearby, slices = self.surroundings(new, first, last)
        nearby = nearby.withColumnsRenamed({s: f"old_{s}" for s in _SCORES})
        columns = ["reading_id", "timestamp", "machine_id", "temperature_c", "vibration_mms", DAY]
        context = nearby.select(*columns, *(f"old_{s}" for s in _SCORES)).join(slices, ["machine_id", DAY])
        context = context.unionByName(new.select(*columns, F.lit(True).alias("redo")), allowMissingColumns=True)
        same = [F.col(s).eqNullSafe(F.col(f"old_{s}")) for s in _SCORES]
        scores = materialize(rolling_zscores(context).where(F.col("redo") & ~(same[0] & same[1])).select("reading_id", DAY, *_SCORES))

        changed = nearby.join(scores.select(DAY).distinct(), DAY, "left_semi")
        corrected = changed.join(scores.drop(DAY), "reading_id", "left").withColumns({s: F.coalesce(s, f"old_{s}") for s in _SCORES})
        added = ratio_features(new).join(scores.drop(DAY), "reading_id")
        names = [*self.schema.fieldNames(), DAY]
        self.write(materialize(corrected.select(*names).unionByName(added.select(*names))))  # before files that it reads are replaced
        return self.read()

    def surroundings(self, new: DataFrame, first: dt.date, last: dt.date) -> tuple[DataFrame, DataFrame]:
        """Stored rows near the days from ``first`` to ``last``, and the days of each machine that a refresh needs.

        ``redo`` marks days with readings whose scores may change; the others come before these and stay as they are.  The
        search starts next to the new readings and goes further until every machine has enough readings on both sides.
        """
        arrived = new.where("machine_id is not null").groupBy("machine_id", DAY).agg(F.count("*").alias("n"), F.lit(True).alias("late"))
        oldest, newest = self.stored().agg(F.min(DAY), F.max(DAY)).first()
        reach = dt.timedelta(days=2)
        while True:
            low, high = first - reach, last + reach
            nearby = self.stored().where(F.col(DAY).between(low, high))
            known = nearby.join(arrived.select("machine_id").distinct(), "machine_id", "left_semi")
            known = known.groupBy("machine_id", DAY).agg(F.count("*").alias("n"), F.lit(False).alias("late"))
            days = known.unionByName(arrived).groupBy("machine_id", DAY).agg(F.sum("n").alias("n"), F.max("late").alias("late"))
            along = Window.partitionBy("machine_id").orderBy(DAY)  # one row a day
            days = days.withColumn("through", F.sum("n").over(along)).withColumn("before", F.col("through") - F.col("n"))
            late = days.groupBy("machine_id").agg(F.min(F.when(F.col("late"), F.col("before"))).alias("ahead"), (F.sum("n") - F.max(F.when(F.col("late"), F.col("through")))).alias("behind"))
            if oldest is None or (low <= oldest and high >= newest) or late.where(F.least("ahead", "behind") < BEFORE).isEmpty():
                break
            reach *= 4
        last_late = F.max(F.when(F.col("late"), F.col("through"))).over(along)
        next_late = F.min(F.when(F.col("late"), F.col("before"))).over(along.rowsBetween(1, Window.unboundedFollowing))
        redo = F.coalesce(F.col("before") - last_late < BEFORE, F.lit(False))
        needed = redo | F.coalesce(next_late - F.col("through") < BEFORE, F.lit(False))
        return nearby, days.withColumn("redo", redo).withColumn("_needed", needed).where("_needed").select("machine_id", DAY, "redo")
