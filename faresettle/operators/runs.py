"""Run bookkeeping from append-only run events.

A run writes a start event (``FAILURE``, ``Initial run entry creation``, end = start) and an
end event carrying its outcome. The current status of a run is its event with the latest end
time; between events with equal end times the end event wins over the start event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresettle.functions.dates import as_date, utc_date

INITIAL_OUTCOME = "FAILURE"
INITIAL_REMARKS = "Initial run entry creation"
REFUSED_REMARKS = "Run has already been run today"
SUCCESS_REMARKS = "Run completed successfully"


def run_history(events: DataFrame) -> DataFrame:
    """Current status of every run and whether it was the first attempt of its UTC day."""
    not_initial = ~((F.col("outcome") == INITIAL_OUTCOME) & (F.col("remarks") == INITIAL_REMARKS))
    status_key = F.struct(F.col("end_ts").alias("e"), not_initial.alias("f"), F.col("outcome").alias("o"), F.col("remarks").alias("r"))
    runs = (
        events.dropDuplicates()
        .groupBy("run_id")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max_by(F.struct("end_ts", "outcome", "remarks"), status_key).alias("_s"),
        )
        .select(
            "run_id",
            utc_date(F.col("start_ts")).alias("run_date"),
            "start_ts",
            F.col("_s.end_ts").alias("end_ts"),
            F.col("_s.outcome").alias("outcome"),
            F.col("_s.remarks").alias("remarks"),
        )
    )
    first = F.row_number().over(Window.partitionBy("run_date").orderBy("start_ts", "run_id")) == 1
    return runs.withColumn("first_of_day", first)


RUN_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_log),
s AS (
  SELECT run_id, min(start_ts) AS start_ts,
         arg_max(end_ts, (end_ts, NOT (outcome = 'FAILURE' AND remarks = 'Initial run entry creation'), outcome, remarks)) AS end_ts,
         arg_max(outcome, (end_ts, NOT (outcome = 'FAILURE' AND remarks = 'Initial run entry creation'), outcome, remarks)) AS outcome,
         arg_max(remarks, (end_ts, NOT (outcome = 'FAILURE' AND remarks = 'Initial run entry creation'), outcome, remarks)) AS remarks
  FROM e GROUP BY run_id
)
SELECT run_id, CAST(timezone('UTC', start_ts) AS DATE) AS run_date, start_ts, end_ts, outcome, remarks,
       row_number() OVER (PARTITION BY CAST(timezone('UTC', start_ts) AS DATE) ORDER BY start_ts, run_id) = 1 AS first_of_day
FROM s
"""


def run_admission(spark: SparkSession, events: DataFrame, start, end) -> DataFrame:
    """For each date: attempts, whether one succeeded, and admission under both rules."""
    start, end = as_date(start), as_date(end)
    days = spark.range(0, (end - start).days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("run_date"))
    per_day = run_history(events).groupBy("run_date").agg(
        F.count_distinct("run_id").alias("attempts"),
        F.bool_or(F.col("outcome") == "SUCCESS").alias("succeeded"),
    )
    joined = days.join(per_day, "run_date", "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0)).cast("long")
    succeeded = F.coalesce(F.col("succeeded"), F.lit(False))
    return joined.select(
        "run_date",
        attempts.alias("attempts"),
        succeeded.alias("succeeded"),
        (attempts == 0).alias("admitted"),
        (~succeeded).alias("admitted_retry"),
    )


RUN_ADMISSION_SQL = f"""
WITH h AS ({RUN_HISTORY_SQL}),
d AS (SELECT CAST(x AS DATE) AS run_date FROM range(TIMESTAMP '2025-11-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(x)),
a AS (SELECT run_date, count(DISTINCT run_id) AS attempts, bool_or(outcome = 'SUCCESS') AS succeeded FROM h GROUP BY run_date)
SELECT d.run_date, coalesce(a.attempts, 0) AS attempts, coalesce(a.succeeded, false) AS succeeded,
       coalesce(a.attempts, 0) = 0 AS admitted, NOT coalesce(a.succeeded, false) AS admitted_retry
FROM d LEFT JOIN a ON d.run_date = a.run_date
"""


def date_labels(history: DataFrame, suffix: str = "_AWP.dat", report_suffix: str = ".txt") -> DataFrame:
    """Texts and file names a run prints for its date, for every date a run started on.

    ``date_text`` heads both reports, ``dispatch_text`` closes them; the three file names are
    those of the bank file, the banking summary and the fraud report of that date.
    """
    d = F.col("run_date")
    stamp = F.date_format(d, "ddMMyyyy")
    return history.select("run_date").distinct().select(
        "run_date",
        F.upper(F.date_format(d, "dd-MMM-yyyy")).alias("date_text"),
        F.date_format(d, "dd MMM yyyy").alias("dispatch_text"),
        F.date_format(d, "ddMMyy").alias("header_date"),
        F.date_format(d, "yyyyMMdd").alias("lodgement_prefix"),
        F.concat(F.lit("DS_"), stamp, F.lit(suffix)).alias("bank_file_name"),
        F.concat(F.lit("BankingSummary_"), stamp, F.lit(report_suffix)).alias("summary_file_name"),
        F.concat(F.lit("FraudReport_"), stamp, F.lit(report_suffix)).alias("fraud_file_name"),
    )
