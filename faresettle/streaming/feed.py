"""Continuous ingest of the terminal feed, and views kept current as it streams in.

The feed is read with ``readStream`` under its declared schema. There is deliberately no
watermark: rows downloaded days or weeks after use must still be paid, so nothing may be
dropped for lateness.

Micro-batches are applied with ``foreachBatch``. Each batch writes its output under a fresh
attempt folder and then a commit marker naming that attempt; readers only see committed
attempts, and a batch whose epoch is already committed is skipped. Together with the
stream's checkpoint this makes a restart resume where it stopped, neither losing nor
repeating a row, and never requires deleting anything.

After every ``FOLD_EVERY`` batches, the list of commits and the current balance breaks are also
written as a whole. Readers take the latest of these and what was committed after it, so a
batch reads no more markers and lists of cards when the stream is old than when it is new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresettle import schemas
from faresettle.operators.alerts import ALERT_SECONDS, card_alerts, time_slot
from faresettle.operators.attribution import terminal_owners
from faresettle.operators.cards import balance_breaks, card_order
from faresettle.operators.ingest import ingest_new, with_ingested
from faresettle.sources.documents import list_folders, path_exists

BREAKS = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("txn_nr", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("old_cents", T.LongType()),
        T.StructField("prev_new_cents", T.LongType()),
    ]
)
TOUCHED = T.StructType([T.StructField("card_id", T.StringType())])
# The last row of each card in card order, and how many rows the card has.
ENDS = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("txn_nr", T.LongType()),
        T.StructField("txn_ts", T.TimestampType()),
        T.StructField("new_cents", T.LongType()),
        T.StructField("txn_count", T.LongType()),
    ]
)
CHAIN = ["card_id", "txn_nr", "txn_ts", "old_cents", "new_cents"]
COMMITS = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())])
ALERTS = T.StructType(
    [
        T.StructField("txn_nr", T.LongType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("txn_ts", T.TimestampType()),
        T.StructField("terminals", T.LongType()),
        T.StructField("txn_count", T.LongType()),
    ]
)
TOTALS = T.StructType(
    [
        T.StructField("merchant_id", T.LongType()),
        T.StructField("new_cents", T.LongType()),
        T.StructField("new_rows", T.LongType()),
    ]
)

INITIAL_EPOCH = -1
FOLD_EVERY = 20


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of arriving Parquet files, under the declared schema.

    Files are taken oldest first; ``files_per_trigger`` bounds how many one micro-batch takes.
    """
    reader = spark.readStream.schema(schemas.FEED)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir).select(*schemas.FEED_COLUMNS)


class CommittedOutputs:
    """Attempt folders plus commit markers under one root; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def commits(self) -> DataFrame:
        mark, folded = self.folded("commits")
        paths = [*folded, *self.marks_after(mark)]
        if not paths:
            return self.spark.createDataFrame([], COMMITS)
        marks = self.spark.read.schema(COMMITS).option("recursiveFileLookup", "true").parquet(*paths)
        # The first committed attempt of an epoch wins.
        return marks.groupBy("epoch").agg(F.min("attempt").alias("attempt"))

    def marks_after(self, mark: str) -> list[str]:
        """Marker folders of the epochs after the one with the marker folder ``mark``."""
        return [folder for folder in list_folders(self.spark, f"{self.root}/commits") if folder.rsplit("/", 1)[-1] > mark]

    def folded(self, kind: str) -> tuple[str, list[str]]:
        """The epoch up to which ``kind`` was last written as a whole, as its marker folder's name, and where; or nothing."""
        for folder in reversed(list_folders(self.spark, f"{self.root}/folded/{kind}")):
            for attempt in list_folders(self.spark, folder):
                if path_exists(self.spark, f"{attempt}/_SUCCESS"):
                    return folder.rsplit("/", 1)[-1], [attempt]
        return "", []

    def fold(self, kind: str, epoch: int, attempt: str, whole: DataFrame) -> None:
        """Write ``whole``, all that ``kind`` says after the committed ``epoch``."""
        whole.write.parquet(f"{self.root}/folded/{kind}/{epoch + 1:012d}/{attempt}")

    def read_after(self, kind: str, schema: T.StructType, mark: str) -> DataFrame:
        """Rows of ``kind`` from the attempts committed after ``mark``, with their ``attempt``; later epochs have greater ones."""
        full = T.StructType(schema.fields + [T.StructField("attempt", T.StringType())])
        attempts = [self.committed_attempt(folder.rsplit("/", 1)[-1]) for folder in self.marks_after(mark)]
        paths = [f"{self.root}/{kind}/attempt={attempt}" for attempt in attempts if attempt]
        paths = [path for path in paths if path_exists(self.spark, path)]
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", f"{self.root}/{kind}").parquet(*paths)

    def is_committed(self, epoch: int) -> bool:
        return self.committed_attempt(f"{epoch + 1:012d}") is not None

    def committed_attempt(self, marks: str) -> str | None:
        """The attempt that the epoch with the marker folder ``marks`` committed (a file listing, no job)."""
        for folder in list_folders(self.spark, f"{self.root}/commits/{marks}"):
            if path_exists(self.spark, f"{folder}/_SUCCESS"):
                return folder.rsplit("/", 1)[-1]
        return None

    def latest(self, kind: str, schema: T.StructType) -> DataFrame | None:
        """Rows of ``kind`` from the last committed attempt alone; None if no attempt wrote any."""
        for marks in reversed(list_folders(self.spark, f"{self.root}/commits")):
            attempt = self.committed_attempt(marks.rsplit("/", 1)[-1])
            if attempt and path_exists(self.spark, f"{self.root}/{kind}/attempt={attempt}"):
                return self.read_attempt(kind, schema, attempt)
        return None

    def read_attempt(self, kind: str, schema: T.StructType, attempt: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{kind}/attempt={attempt}")

    def new_attempt(self, epoch: int) -> str:
        return f"{epoch + 1:012d}-{uuid.uuid4().hex[:12]}"

    def write(self, kind: str, attempt: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/{kind}/attempt={attempt}")

    def commit(self, epoch: int, attempt: str) -> None:
        marker = self.spark.createDataFrame([(epoch, attempt)], COMMITS).coalesce(1)
        marker.write.parquet(f"{self.root}/commits/{epoch + 1:012d}/{attempt}")
        if self.folds_after(epoch):
            self.fold("commits", epoch, attempt, self.commits().coalesce(1))

    def folds_after(self, epoch: int) -> bool:
        return epoch > INITIAL_EPOCH and (epoch + 1) % FOLD_EVERY == 0

    def read(self, kind: str, schema: T.StructType) -> DataFrame:
        """Rows of ``kind`` from committed attempts, with their ``epoch``."""
        full = T.StructType(schema.fields + [T.StructField("attempt", T.StringType())])
        path = f"{self.root}/{kind}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], T.StructType(full.fields + [T.StructField("epoch", T.LongType())]))
        return self.spark.read.schema(full).parquet(path).join(self.commits(), "attempt")


def place(prefix: str = "") -> F.Column:
    """What rows of a card are ordered by: time, rows without one last, then transaction number."""
    ts = F.col(f"{prefix}txn_ts")
    return F.struct(ts.isNull().alias("n"), ts.alias("t"), F.col(f"{prefix}txn_nr").alias("k"))


def chain_ends(rows: DataFrame) -> DataFrame:
    """The last row of each card in ``rows`` and the number of its rows, or the sum of ``txn_count`` if there is one."""
    count = F.sum("txn_count") if "txn_count" in rows.columns else F.count(F.lit(1))
    last = F.max(F.struct(place().alias("_place"), "new_cents"))
    ends = rows.filter(F.col("card_id").isNotNull()).groupBy("card_id").agg(last.alias("_last"), count.alias("txn_count"))
    return ends.select("card_id", F.col("_last._place.k").alias("txn_nr"), F.col("_last._place.t").alias("txn_ts"), "_last.new_cents", "txn_count")


class FeedIngest:
    """Applies feed micro-batches to a base ledger: new transaction numbers once each.

    With ``track_breaks`` it also keeps the balance breaks of every card current. New rows that
    come after all known ones of their card only continue its chain. A card with a late row is
    put in order again over its full known history, so the row takes its place in time and can
    withdraw a break flagged earlier.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_ledger: DataFrame,
        root: str,
        track_breaks: bool = False,
        owners: DataFrame | None = None,
        track_alerts: bool = False,
    ):
        self.owners = owners
        self.spark = spark
        self.base_ledger = base_ledger
        self.outputs = CommittedOutputs(spark, root)
        self.track_breaks = track_breaks
        self.track_alerts = track_alerts

    def ingested(self) -> DataFrame:
        """Ledger rows appended by committed batches."""
        return self.outputs.read("ingested", schemas.LEDGER).select(*schemas.LEDGER_COLUMNS)

    def ledger(self) -> DataFrame:
        return with_ingested(self.base_ledger, self.ingested())

    def initialise(self) -> None:
        """Record the breaks or alerts of the base ledger once, before any batch."""
        if not (self.track_breaks or self.track_alerts) or self.outputs.is_committed(INITIAL_EPOCH):
            return
        attempt = self.outputs.new_attempt(INITIAL_EPOCH)
        if self.track_breaks:
            self.outputs.write("breaks", attempt, balance_breaks(self.base_ledger))
            self.outputs.write("ends", attempt, chain_ends(self.base_ledger))
        if self.track_alerts:
            self.outputs.write("alerts", attempt, card_alerts(self.base_ledger))
        self.outputs.commit(INITIAL_EPOCH, attempt)

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        if self.outputs.is_committed(epoch):
            return
        attempt = self.outputs.new_attempt(epoch)
        known = self.ledger()
        self.outputs.write("ingested", attempt, ingest_new(batch, known))
        fresh = self.outputs.read_attempt("ingested", schemas.LEDGER, attempt)
        if self.track_breaks:
            self._continue_chains(known, fresh, attempt)
        if self.track_alerts:
            self.outputs.write("alerts", attempt, self._raised_alerts(known, fresh))
        if self.owners is not None:
            self.outputs.write("totals", attempt, self._updated_totals(fresh))
        self.outputs.commit(epoch, attempt)
        if self.track_breaks and self.outputs.folds_after(epoch):
            self.outputs.fold("breaks", epoch, attempt, self.breaks())

    def _continue_chains(self, known: DataFrame, fresh: DataFrame, attempt: str) -> None:
        """Write the breaks that the new rows bring, the cards with late rows, and where all cards now end.

        Cards without late rows are continued from their last row, which supplies the previous balance and
        the number of rows before. Only for cards with late rows the history is looked at: all of it, so
        their earlier breaks are found again.
        """
        fresh = fresh.filter(F.col("card_id").isNotNull()).select(*CHAIN)
        ends = self.outputs.latest("ends", ENDS)
        if ends is None:
            ends = chain_ends(known)
        end = ends.select("card_id", place().alias("_end"))
        self.outputs.write("touched", attempt, fresh.join(end, "card_id").filter(place() < F.col("_end")).select("card_id").distinct())
        late = self.outputs.read_attempt("touched", TOUCHED, attempt)
        none = F.lit(0).cast("long")
        history = known.select(*CHAIN).join(late, "card_id", "left_semi")
        last = ends.join(fresh.select("card_id"), "card_id", "left_semi").join(late, "card_id", "left_anti")
        rows = fresh.unionByName(history).withColumn("skipped", none).unionByName(
            last.select("card_id", "txn_nr", "txn_ts", none.alias("old_cents"), "new_cents", (F.col("txn_count") - 1).alias("skipped"))
        )
        breaks = card_order(rows, running=("skipped",)).filter("is_break")
        position = (F.col("position") + F.col("skipped")).alias("position")
        self.outputs.write("breaks", attempt, breaks.select("card_id", "txn_nr", position, "old_cents", "prev_new_cents"))
        added = fresh.select("card_id", "txn_nr", "txn_ts", "new_cents", F.lit(1).cast("long").alias("txn_count"))
        self.outputs.write("ends", attempt, chain_ends(ends.unionByName(added)))

    def _raised_alerts(self, known: DataFrame, fresh: DataFrame) -> DataFrame:
        """Alerts among the rows of a card shortly before and after each of its new rows.

        A late row counts in the windows of rows that came long before it. Of the history, only the time
        slots around new rows are looked at.
        """
        slot = time_slot(F.col("txn_ts"))
        around = F.explode(F.array_distinct(F.array(*[time_slot(F.col("txn_ts"), by) for by in (-ALERT_SECONDS, 0, ALERT_SECONDS)]))).alias("_slot")
        touched = fresh.filter(F.col("card_id").isNotNull() & F.col("txn_ts").isNotNull()).select("card_id", around).distinct()
        rows = with_ingested(known, fresh).withColumn("_slot", slot).join(touched, ["card_id", "_slot"], "left_semi")
        return card_alerts(rows.drop("_slot"))

    def alerts(self) -> DataFrame:
        """All alerts so far. New rows only add to a window, so the highest counts of a row are its latest."""
        found = self.outputs.read("alerts", ALERTS).groupBy("txn_nr", "card_id", "txn_ts")
        return found.agg(F.max("terminals").alias("terminals"), F.max("txn_count").alias("txn_count"))

    def _updated_totals(self, fresh: DataFrame) -> DataFrame:
        """The previous per-merchant totals plus this batch's newly ingested, attributed rows."""
        delta = (
            fresh.groupBy("terminal_id")
            .agg(F.sum("amount_cents").alias("new_cents"), F.count(F.lit(1)).alias("new_rows"))
            .join(self.owners, "terminal_id")
            .select("merchant_id", "new_cents", "new_rows")
        )
        both = self.totals().unionByName(delta)
        return both.groupBy("merchant_id").agg(
            F.sum("new_cents").cast("long").alias("new_cents"), F.sum("new_rows").cast("long").alias("new_rows")
        )

    def totals(self) -> DataFrame:
        """Per-merchant totals of all rows ingested so far, from the latest committed batch."""
        totals = self.outputs.latest("totals", TOTALS)
        return self.spark.createDataFrame([], TOTALS) if totals is None else totals

    def breaks(self) -> DataFrame:
        """Current balance breaks: per card, those found since a batch last put all its rows in order."""
        mark, folded = self.outputs.folded("breaks")
        latest = self.outputs.read_after("touched", TOUCHED, mark).groupBy("card_id").agg(F.max("attempt").alias("_since"))
        found = self.outputs.read_after("breaks", BREAKS, mark).join(latest, "card_id", "left")
        found = found.filter(F.col("_since").isNull() | (F.col("attempt") >= F.col("_since"))).select(*BREAKS.fieldNames())
        if not folded:
            return found
        return found.unionByName(self.spark.read.schema(BREAKS).parquet(*folded).join(latest, "card_id", "left_anti"))

    def run(self, feed_stream: DataFrame, checkpoint: str):
        """Process everything available in the stream, then stop; returns the finished query."""
        self.initialise()
        query = (
            feed_stream.writeStream.foreachBatch(lambda df, epoch: self.process_batch(df, epoch))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query


def stream_ingest(
    spark: SparkSession, source_dir: str, base_ledger: DataFrame, root: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest every feed file in ``source_dir`` continuously; returns all rows appended so far."""
    ingest = FeedIngest(spark, base_ledger, f"{root}/store")
    ingest.run(read_feed_stream(spark, source_dir, files_per_trigger), f"{root}/checkpoint")
    return ingest.ingested()


def stream_balance_breaks(
    spark: SparkSession, source_dir: str, base_ledger: DataFrame, root: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Balance breaks over the base ledger plus every streamed row, kept current per batch."""
    ingest = FeedIngest(spark, base_ledger, f"{root}/store", track_breaks=True)
    ingest.run(read_feed_stream(spark, source_dir, files_per_trigger), f"{root}/checkpoint")
    return ingest.breaks()


def stream_card_alerts(
    spark: SparkSession, source_dir: str, base_ledger: DataFrame, root: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Alerts for cards used at many terminals within minutes, raised batch by batch as the feed streams in."""
    ingest = FeedIngest(spark, base_ledger, f"{root}/store", track_alerts=True)
    ingest.run(read_feed_stream(spark, source_dir, files_per_trigger), f"{root}/checkpoint")
    return ingest.alerts()


def stream_merchant_totals(
    spark: SparkSession,
    source_dir: str,
    base_ledger: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    root: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-merchant totals of feed rows the base ledger lacks, kept current batch by batch.

    Each batch ingests its new transaction numbers (copies collapse against everything
    ingested before, so no deduplication state grows in the stream) and adds their cents,
    pre-aggregated per terminal, to the previous totals, one row per merchant.
    """
    owners = terminal_owners(terminals, merchants)
    ingest = FeedIngest(spark, base_ledger, f"{root}/store", owners=owners)
    ingest.run(read_feed_stream(spark, source_dir, files_per_trigger), f"{root}/checkpoint")
    return ingest.totals()
