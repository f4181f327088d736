"""The daily settlement run and the append-only store that publishes it.

Parquet tables cannot be updated in place, so a run never changes what it read. Each run
writes its ingested rows, its settlement batch, its stamp links ``(txn_nr, lodgement_nr)``
and its documents under its own ``run_id``, and appends a ``SUCCESS`` event last. Readers
only see output of runs with a ``SUCCESS`` event, so a run stopped part way leaves nothing
visible, and a retry pays every transaction exactly once. The store assumes one writer at a
time; run ids are never reused, so nothing is ever overwritten or deleted.

A run starts from the open rows that the run before it left, so its cost follows what is still
to be paid and not the age of the store.

Layout under the store folder::

    events/<uuid>/                run events (start, end), appended
    ingested/run_id=N/            feed rows the run appended to the ledger
    settlements/run_id=N/         the run's batch: credits then the debit
    stamps/run_id=N/              (txn_nr, lodgement_nr) links of the rows it paid
    open/run_id=N/                ledger rows still to be paid after the run
    added/after_run=N/<uuid>/     feed rows ingested between run N and the next one
    documents/run_id=N/<file>     bank file and banking summary
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faresettle import schemas
from faresettle.functions.dates import as_date
from faresettle.operators import runs as run_ops
from faresettle.operators.config import resolve_run_settings
from faresettle.operators.ingest import ingest_new, with_ingested
from faresettle.operators.settle import (
    CREDIT_CODE,
    apply_stamp_links,
    check_capacity,
    lodgement_numbers,
    merchant_totals,
    organisation_debit,
    run_timestamp,
    settlement_batch,
    settlement_records,
    stamp_transactions,
    unpaid_rows,
)
from faresettle.plans.documents import bank_file, banking_summary, with_file
from faresettle.session import checkpointed
from faresettle.sources.documents import list_files, list_folders, path_exists, read_documents, write_documents
from faresettle.sources.tables import Tables

BATCH = T.StructType(schemas.SETTLEMENTS.fields + [T.StructField("seq", T.LongType())])
STAMP_ROWS = T.StructType(
    [
        T.StructField("txn_nr", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("lodgement_nr", T.StringType()),
    ]
)
KIND_SCHEMAS = {"ingested": schemas.LEDGER, "settlements": BATCH, "stamps": STAMP_ROWS, "open": schemas.LEDGER}


class RunRefused(RuntimeError):
    """Another run already started (or succeeded) on the run date."""


class SettlementStore:
    """Append-only output of daily runs under one folder, published per run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, kind: str) -> str:
        return f"{self.root}/{kind}"

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    # run events -----------------------------------------------------------------------
    def events(self) -> DataFrame:
        path = self._path("events")
        if not path_exists(self.spark, path):
            return self._empty(schemas.RUN_EVENTS)
        return self.spark.read.schema(schemas.RUN_EVENTS).option("recursiveFileLookup", "true").parquet(path)

    def append_event(self, run_id: int, start_ts: dt.datetime, end_ts: dt.datetime, outcome: str, remarks: str) -> None:
        row = [(run_id, start_ts, end_ts, outcome, remarks)]
        self.spark.createDataFrame(row, schemas.RUN_EVENTS).coalesce(1).write.parquet(f"{self._path('events')}/{uuid.uuid4().hex}")

    def published_runs(self) -> DataFrame:
        return self.events().filter(F.col("outcome") == "SUCCESS").select("run_id").distinct()

    def last_published(self) -> int:
        """The latest successful run; 0 before the first."""
        return int(self.published_runs().agg(F.max("run_id")).first()[0] or 0)

    def run_on(self, run_date) -> int | None:
        """The successful run of ``run_date``, if there was one."""
        runs = run_ops.run_history(self.events()).filter((F.col("run_date") == F.lit(as_date(run_date))) & (F.col("outcome") == "SUCCESS"))
        return runs.agg(F.max("run_id")).first()[0]

    # run outputs ----------------------------------------------------------------------
    def write(self, kind: str, run_id: int, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{self._path(kind)}/run_id={run_id}")

    def _all(self, kind: str) -> DataFrame:
        schema = T.StructType(KIND_SCHEMAS[kind].fields + [T.StructField("run_id", T.LongType())])
        path = self._path(kind)
        if not path_exists(self.spark, path):
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(path)

    def run_output(self, kind: str, run_id: int | None) -> DataFrame:
        """What one run wrote, published or not; no rows for no run."""
        path = f"{self._path(kind)}/run_id={run_id}"
        if not path_exists(self.spark, path):
            return self._empty(KIND_SCHEMAS[kind])
        return self.spark.read.schema(KIND_SCHEMAS[kind]).parquet(path)

    def published(self, kind: str) -> DataFrame:
        """Output of successful runs only."""
        return self._all(kind).join(self.published_runs(), "run_id", "left_semi").drop("run_id")

    def documents_dir(self, run_id: int) -> str:
        return f"{self._path('documents')}/run_id={run_id}"

    def documents(self, run_id: int) -> DataFrame:
        return read_documents(self.spark, list_files(self.spark, self.documents_dir(run_id)))

    # rows ingested between runs -------------------------------------------------------
    def add_rows(self, rows: DataFrame) -> DataFrame:
        """Append pending ledger rows, for the next run to pay; returns them as stored."""
        path = f"{self._path('added')}/after_run={self.last_published()}/{uuid.uuid4().hex}"
        rows.select(*schemas.LEDGER_COLUMNS).write.parquet(path)
        return self.spark.read.schema(schemas.LEDGER).parquet(path)

    def added_rows(self, after_run: int | None = None) -> DataFrame:
        """Rows ingested on their own: all, or those that came after a given run. A broken-off write doesn't count."""
        root = self._path("added")
        runs = list_folders(self.spark, root) if after_run is None else [f"{root}/after_run={after_run}"]
        paths = [p for run in runs for p in list_folders(self.spark, run) if path_exists(self.spark, f"{p}/_SUCCESS")]
        return self.spark.read.schema(schemas.LEDGER).parquet(*paths) if paths else self._empty(schemas.LEDGER)

    # current state --------------------------------------------------------------------
    def open_rows(self, base_ledger: DataFrame) -> DataFrame:
        """Rows still to be paid: what the latest run left (at first the pending base rows), and those added since."""
        latest = self.last_published()
        left = self.run_output("open", latest) if latest else base_ledger.filter(F.col("lodgement_nr").isNull())
        return with_ingested(left, self.added_rows(latest))

    def ingested_rows(self) -> DataFrame:
        """Every row that runs and separate ingests appended to the ledger."""
        return with_ingested(self.published("ingested"), self.added_rows())

    def known_transactions(self, base_ledger: DataFrame) -> DataFrame:
        """``txn_nr`` of every row of the current ledger."""
        return base_ledger.select("txn_nr").unionByName(self.ingested_rows().select("txn_nr"))

    def ledger(self, base_ledger: DataFrame) -> DataFrame:
        """Base ledger plus published ingested rows, with published stamps applied.

        Rows the base ledger already settled can never take a stamp, so only the open rows
        (pending base rows and ingested rows) are joined with the stamp links.
        """
        settled = base_ledger.filter(F.col("lodgement_nr").isNotNull()).select(*schemas.LEDGER_COLUMNS)
        open_rows = with_ingested(base_ledger.filter(F.col("lodgement_nr").isNull()), self.ingested_rows())
        stamped = apply_stamp_links(open_rows, self.published("stamps").select("txn_nr", "lodgement_nr"))
        return settled.unionByName(stamped)

    def settlements(self, base_settlements: DataFrame) -> DataFrame:
        published = self.published("settlements").select(*schemas.SETTLEMENT_COLUMNS)
        return base_settlements.select(*schemas.SETTLEMENT_COLUMNS).unionByName(published)

    def run_events(self, base_events: DataFrame) -> DataFrame:
        return base_events.unionByName(self.events())


class SettledTables(Tables):
    """The tables of ``base`` as the runs published in ``store`` have left them.

    Every job takes them in place of a folder, and then sees and continues that state.
    """

    def __init__(self, base: Tables, store: SettlementStore):
        super().__init__(base.spark, base.folder)
        self.base = base
        self.store = store

    @property
    def ledger(self) -> DataFrame:
        return self.store.ledger(self.base.ledger)

    @property
    def settlements(self) -> DataFrame:
        return self.store.settlements(self.base.settlements)

    @property
    def run_log(self) -> DataFrame:
        return self.store.run_events(self.base.run_log)


def next_run_id(events: DataFrame) -> int:
    value = events.agg(F.max("run_id")).first()[0]
    return int(value or 0) + 1


def runs_on(events: DataFrame, run_date) -> tuple[int, list]:
    """The highest run id so far and the (run_id, outcome) of runs started on ``run_date``."""
    day = F.lit(as_date(run_date))
    history = run_ops.run_history(events)
    rows = history.filter(F.col("run_date") == day).select("run_id", "outcome").unionByName(
        history.agg(F.max("run_id").alias("run_id")).select("run_id", F.lit(None).cast("string").alias("outcome"))
    ).collect()
    highest = max((r["run_id"] for r in rows if r["run_id"] is not None), default=0)
    return highest, [(r["run_id"], r["outcome"]) for r in rows if r["outcome"] is not None]


def admitted(events: DataFrame, run_id: int, run_date, retry_failed: bool = False) -> bool:
    """Whether run ``run_id`` may proceed: by default no other run may have started that day;
    with ``retry_failed`` only a successful run blocks."""
    _, same_day = runs_on(events, run_date)
    return _admits(same_day, run_id, retry_failed)


def _admits(same_day: list, run_id: int, retry_failed: bool) -> bool:
    others = [outcome for rid, outcome in same_day if rid != run_id]
    if retry_failed:
        others = [o for o in others if o == "SUCCESS"]
    return not others


def daily_settlement(
    tables, store: SettlementStore, run_date, retry_failed: bool = False, check_admission: bool = True
) -> DataFrame:
    """Settle one day end to end and publish it; returns the published batch.

    Admit the run, ingest unseen feed rows, total pending attributed rows per merchant, pay
    those strictly above the day's minimum, stamp their rows, write the bank file and the
    banking summary, then publish all of it with the run's SUCCESS event. A refused run
    returns no rows. Any error records a FAILURE event with the error text and is re-raised;
    nothing of a failed run becomes visible. Without ``check_admission`` the run log has no say, which
    shows what a run would do on a day that already had one.
    """
    spark = tables.spark
    day = as_date(run_date)
    run_ts = run_timestamp(day)
    highest, same_day = runs_on(store.run_events(tables.run_log), day)
    run_id = highest + 1
    store.append_event(run_id, run_ts, run_ts, run_ops.INITIAL_OUTCOME, run_ops.INITIAL_REMARKS)
    empty = spark.createDataFrame([], schemas.SETTLEMENTS)
    try:
        if check_admission and not _admits(same_day, run_id, retry_failed):
            store.append_event(run_id, run_ts, run_ts, "FAILURE", run_ops.REFUSED_REMARKS)
            return empty
        history = store.settlements(tables.settlements)
        sources = [history.select("lodgement_nr"), tables.ledger.select("lodgement_nr")]
        settings = resolve_run_settings(tables, counter_sources=sources)

        store.write("ingested", run_id, ingest_new(tables.feed, store.known_transactions(tables.ledger), as_of=day))
        pending = with_ingested(store.open_rows(tables.ledger), store.run_output("ingested", run_id))

        offset = settings.offset
        # One row per due merchant; checkpointed so credits and the debit read one result.
        due = checkpointed(merchant_totals(pending, tables.terminals, tables.merchants, settings.minimum_for(day)))
        check_capacity(due)
        numbers = lodgement_numbers(due, offset, day, int(settings.organisation.org_id))
        credits = settlement_records(due, numbers, settings.variables, run_ts)
        debit = organisation_debit(credits, settings.organisation, settings.variables, run_ts)
        store.write("settlements", run_id, settlement_batch(credits, debit, offset))
        batch = store.run_output("settlements", run_id)

        paid = batch.filter(F.col("tran_code") == CREDIT_CODE)
        store.write("stamps", run_id, stamp_transactions(pending, paid, tables.terminals, tables.merchants))
        store.write("open", run_id, unpaid_rows(pending, paid, tables.terminals, tables.merchants))

        documents = bank_file(with_file(batch, day), settings.variables, settings.organisation).unionByName(
            banking_summary(spark, history.unionByName(batch.select(*schemas.SETTLEMENT_COLUMNS)), day)
        )
        write_documents(documents, store.documents_dir(run_id))
        store.append_event(run_id, run_ts, run_ts, "SUCCESS", run_ops.SUCCESS_REMARKS)
    except Exception as exc:
        message = f"ERROR ENCOUNTERED: {type(exc).__name__}: {exc}"
        store.append_event(run_id, run_ts, run_ts, "FAILURE", message)
        raise
    return store.run_output("settlements", run_id).select(*schemas.SETTLEMENT_COLUMNS)


def last_run_id(store: SettlementStore) -> int:
    return int(store.events().agg(F.max("run_id")).first()[0])


def settlement_series(tables, store: SettlementStore, run_dates) -> DataFrame:
    """Run the daily settlement for each date in turn against one store; one row per run.

    A refused or failed run changes only the run events: its counts and sums are 0, and the next
    run still starts.
    """
    spark = tables.spark
    runs, parts = [], []
    for run_no, run_date in enumerate(map(as_date, run_dates), 1):
        try:
            daily_settlement(tables, store, run_date)
        except Exception as exc:
            # The run has recorded its error; one that could not even start stops the series.
            if not runs_on(store.events(), run_date)[1]:
                raise exc
        run_id = last_run_id(store)
        runs.append((run_no, run_date, run_id))
        published = store.published_runs().filter(F.col("run_id") == run_id).count() > 0
        if published:
            batch = store.run_output("settlements", run_id)
            credit = F.col("tran_code") == CREDIT_CODE
            parts += [
                store.run_output("ingested", run_id).agg(F.lit(run_no).alias("run_no"), F.count(F.lit(1)).alias("ingested_rows")),
                store.run_output("stamps", run_id).agg(F.lit(run_no).alias("run_no"), F.count(F.lit(1)).alias("stamped_rows")),
                batch.agg(
                    F.lit(run_no).alias("run_no"),
                    F.count(F.when(credit, 1)).alias("credits"),
                    F.sum(F.when(credit, F.col("settle_cents"))).alias("credit_cents"),
                    F.max(F.when(~credit, F.col("lodgement_nr"))).alias("debit_lodgement_nr"),
                ),
            ]
        parts.append(store.open_rows(tables.ledger).agg(F.lit(run_no).alias("run_no"), F.count(F.lit(1)).alias("pending_rows")))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.unionByName(part, allowMissingColumns=True)
    names = ["ingested_rows", "stamped_rows", "credits", "credit_cents", "pending_rows"]
    missing = [n for n in [*names, "debit_lodgement_nr"] if n not in counts.columns]
    counts = counts.select("*", *[F.lit(None).alias(n) for n in missing])
    per_run = counts.groupBy("run_no").agg(
        *[F.coalesce(F.max(n), F.lit(0)).cast("long").alias(n) for n in names],
        F.max("debit_lodgement_nr").cast("string").alias("debit_lodgement_nr"),
    )
    outcomes = run_ops.run_history(store.events()).select("run_id", "outcome", "remarks")
    listed = spark.createDataFrame(runs, "run_no bigint, run_date date, run_id bigint")
    return listed.join(outcomes, "run_id").join(per_run, "run_no").select(
        "run_no", "run_date", "outcome", "remarks", "ingested_rows", "stamped_rows", "credits", "credit_cents",
        "debit_lodgement_nr", "pending_rows",
    )
