"""Tables of readings partitioned by day, kept current without rewriting days that nothing changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources.tables import clean_sensors

DAY = "event_date"


class DayTable:
    """Rows at ``root``, partitioned by the day of their ``timestamp``.

    Spark replaces partitions one after the other: keep a copy of the table if a write may be cut off.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.stored_schema = T.StructType([*schema.fields, T.StructField(DAY, T.DateType())])

    def stored(self) -> DataFrame:
        """All rows with their day."""
        return self.spark.read.schema(self.stored_schema).parquet(self.root)

    def read(self) -> DataFrame:
        return self.stored().drop(DAY)

    def write(self, rows: DataFrame, mode: str = "overwrite") -> None:
        """Write rows that have their day: ``append`` to it, or replace just the days that occur.  The first write creates the table.

        ``rows`` must not be read from the table itself in the same plan.
        """
        even = rows.select(*self.schema.fieldNames(), DAY).hint("rebalance", DAY)  # few files a day, however large it is
        even.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.root)

    def arrivals(self, batch: DataFrame) -> DataFrame:
        """The readings of a batch that the table doesn't hold yet, each once, with NaN as null and their day.

        A resent reading is a copy, so only the days that the batch names are looked at.
        """
        new = clean_sensors(batch.dropDuplicates(["reading_id"])).withColumn(DAY, F.to_date("timestamp"))
        days = new.select(DAY).distinct()
        known = self.stored().select("reading_id", DAY).join(days, DAY, "left_semi")
        return new.join(known, [DAY, "reading_id"], "left_anti")
