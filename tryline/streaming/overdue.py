"""A watch over the crawl: which matches still lack their stat page some days after their team sheet.

Both kinds of landings run through one stream, whose time is the greatest
capture time so far. Each micro-batch folds its landings into one narrow row per match
and raises an alert for every match whose time is up. Landings that arrive late
still count, in any order: a page captured in time takes its alert back.

A batch reads the state of the batch before, and writes its own state and alerts
to places of their own. A batch that stopped half-way is simply
run again, so a restart neither loses a landing nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.functions.columns import capture_parts
from tryline.schemas import _struct
from tryline.sources.sinks import append_rows, materialize
from tryline.sources.tables import read_table

STATE_SCHEMA = _struct("capture string, sheet_at timestamp_ntz, page_at timestamp_ntz, seen_at timestamp_ntz, alerted boolean")
ALERT_SCHEMA = _struct("capture string, sheet_at timestamp_ntz, due_at timestamp_ntz, change string, batch bigint")


class Watch:
    """Where a watch keeps its state and alerts, and how many days a stat page may take."""

    def __init__(self, folder: str, days: int = 7):
        self.folder, self.days = folder.rstrip("/"), days

    def due_at(self) -> Column:
        return F.col("sheet_at") + F.make_dt_interval(days=F.lit(self.days))

    def late(self, clock) -> Column:
        """Whether a match's page isn't in time, once the stream's time is ``clock``."""
        missing = F.col("page_at").isNull() | (F.col("page_at") > self.due_at())
        return F.coalesce(F.col("capture").isNotNull() & missing & (self.due_at() < F.lit(clock).cast("timestamp_ntz")), F.lit(False))

    def state(self, spark: SparkSession, batch: int) -> DataFrame:
        """The state after a batch; only those of the last two are kept."""
        return read_table(spark, f"{self.folder}/state/{batch % 2}", STATE_SCHEMA)

    def apply(self, landings: DataFrame, batch: int) -> None:
        """Folds the landings (page, capture, captured_at) of one micro-batch into the state and writes its alerts."""
        spark = landings.sparkSession
        fresh = landings.groupBy("capture").agg(
            F.min(F.when(~F.col("page"), F.col("captured_at"))).alias("sheet_at"), F.min(F.when(F.col("page"), F.col("captured_at"))).alias("page_at"),
            F.max("captured_at").alias("seen_at"), F.lit(False).alias("alerted"))
        merged = self.state(spark, batch - 1).unionByName(fresh).groupBy("capture").agg(
            *[F.min(c).alias(c) for c in ("sheet_at", "page_at")], F.max("seen_at").alias("seen_at"), F.max("alerted").alias("before"))
        merged = materialize(merged)
        judged = merged.withColumn("alerted", self.late(merged.agg(F.max("seen_at")).first()[0]))
        judged.select(*STATE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{self.folder}/state/{batch % 2}")
        changed = judged.where("alerted != before")
        changed.select("capture", "sheet_at", self.due_at().alias("due_at"), F.when(F.col("alerted"), "raised").otherwise("withdrawn").alias("change")).write.mode(
            "overwrite").parquet(f"{self.folder}/alerts/batch={batch}")
        append_rows(spark.createDataFrame([(batch,)], "batch long").coalesce(1), f"{self.folder}/done")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """All alerts so far with the number of their batch, in ``change`` 'raised' or 'withdrawn'."""
        return read_table(spark, f"{self.folder}/alerts", ALERT_SCHEMA)

    def overdue(self, spark: SparkSession) -> DataFrame:
        """capture, sheet_at and due_at of the matches whose alert stands."""
        last = read_table(spark, f"{self.folder}/done", _struct("batch bigint")).agg(F.max("batch")).first()[0]
        return self.state(spark, -1 if last is None else last).where("alerted").select("capture", "sheet_at", self.due_at().alias("due_at"))


def start_watch(sheets: DataFrame, pages: DataFrame, watch: Watch, available_now: bool = True):
    """Starts the watch over two streams of landings, team sheets and stat pages; returns the StreamingQuery."""
    def landings(docs: DataFrame, kind: str) -> DataFrame:
        capture, found = capture_parts("path")
        # Landings of other kinds move the stream's time as well.
        return docs.select(F.lit(kind == "game_stats").alias("page"), F.when(found == kind, capture).alias("capture"), "captured_at")

    writer = landings(sheets, "teams").unionByName(landings(pages, "game_stats")).writeStream.foreachBatch(watch.apply).option(
        "checkpointLocation", f"{watch.folder}/progress")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()
