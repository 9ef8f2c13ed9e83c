"""Raw records kept up to date in runs, each holding only what one fetch brought.

A refresh adds a folder with the records it fetched, and then one row to the ledger. Readers follow the
ledger alone, so a run that fails in between changes neither the records nor the time the next refresh
starts from. Of a record that several runs hold, the latest run's counts, as a whole.

Reading looks up record ids of the later runs only, which are few next to the first one. ``merge`` writes
all records as one new run when runs have become many. One refresh or merge may run at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from filingflow.schema import RAW_COLUMNS, RAW_SCHEMA

RUN_SCHEMA = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in RAW_SCHEMA.fields)}, run int"
#: ``whole``: the run holds all records, and earlier ones no longer count.
LEDGER_SCHEMA = "run int, folder string, whole boolean, modified string, records long"
MODIFIED = "last_modified_date_time"


@dataclass(frozen=True)
class RecordRuns:
    """The runs and their ledger under ``root``."""

    root: str

    def entries(self, spark: SparkSession) -> list[Row]:
        """The ledger's rows that count, oldest first: the last whole run and those after it."""
        path = f"{self.root}/ledger"
        spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(path)
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path)
        whole = Window.orderBy("run").rowsBetween(1, Window.unboundedFollowing)
        last = ledger.withColumn("replaced", F.coalesce(F.max("whole").over(whole), F.lit(False)))
        return last.where(~F.col("replaced")).drop("replaced").orderBy("run").collect()

    def modified(self, spark: SparkSession) -> str | None:
        """The greatest modification time of all records, as text; None before the first run."""
        return max((e["modified"] for e in self.entries(spark) if e["modified"] is not None), default=None)

    def add(self, records: DataFrame, whole: bool = False) -> None:
        """Add fetched records as a run; of rows that repeat a record id, the one modified last counts."""
        spark = records.sparkSession
        entries = self.entries(spark)
        run, folder = entries[-1]["run"] + 1 if entries else 1, f"{self.root}/runs/{uuid.uuid4().hex}"
        latest = Window.partitionBy("record_id").orderBy(F.desc_nulls_last(MODIFIED))
        once = records.select(*RAW_COLUMNS).withColumn("run", F.row_number().over(latest)).where("run = 1")
        seen = Observation(f"run_{run}")
        once = once.withColumn("run", F.lit(run)).observe(seen, F.max(MODIFIED).alias("modified"), F.count(F.lit(1)).alias("records"))
        once.write.parquet(folder)
        row = (run, folder, whole, seen.get["modified"], seen.get["records"])
        spark.createDataFrame([row], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/ledger")

    def read(self, spark: SparkSession) -> DataFrame:
        """All records, each once, as its latest run has it."""
        folders = [e["folder"] for e in self.entries(spark)]
        if not folders:
            return spark.createDataFrame([], RAW_SCHEMA)
        read = spark.read.schema(RUN_SCHEMA)
        rows = read.parquet(*folders)
        if len(folders) > 1:
            later = read.parquet(*folders[1:]).groupBy("record_id").agg(F.max("run").alias("latest"))
            rows = rows.join(later, "record_id", "left").where(F.coalesce("latest", "run") == F.col("run"))
        return rows.select(*RAW_COLUMNS)

    def merge(self, spark: SparkSession) -> None:
        """Write all records as one run that stands for those before it."""
        self.add(self.read(spark), whole=True)
