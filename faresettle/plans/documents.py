"""Bank file, daily banking summary and fraud report as ``(file_name, line_no, line)`` rows.

Every document is built from column expressions over DataFrames, so the order of lines is
data (``line_no``) and the documents can be tested, unioned and written in one pass. Bank
file numbers that do not fit their fields fail the job instead of being cut.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresettle.functions.dates import as_date, dates_between, ddmmyyyy
from faresettle.functions.money import cents_to_dollars
from faresettle.functions.text import (
    blanks,
    fit_left,
    fit_text_strict,
    format_bsb,
    six_digit_bsb,
    zero_pad_number,
    zero_pad_text_strict,
)
from faresettle.operators.audit import created_between, ranked_by_day, summary_lines
from faresettle.operators.settle import CREDIT_CODE, DEBIT_CODE
from faresettle.session import checkpointed

FILE_SUFFIX = "_AWP.dat"

REPORT_SUFFIX = ".txt"



def _printed(name: str, kind: str) -> F.Column:
    """A column as report text: cents as dollars, times to the second, NULL as nothing."""
    value = F.col(name)
    if name.endswith("_cents"):
        value = cents_to_dollars(value)
    elif kind == "timestamp":
        value = F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return F.coalesce(value.cast("string"), F.lit(""))


def with_table_lines(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, str]:
    """``rows`` with ``line``, their ``columns`` as a line of a table; and the line of headings.

    Headings are the names of the columns, which are as wide as their longest value. Numbers stand to the
    right. ``rows`` is read twice, so it should be stored first.
    """
    kinds = dict(rows.dtypes)
    texts = {name: _printed(name, kinds[name]) for name in columns}
    longest = rows.agg(*[F.max(F.length(text)).alias(name) for name, text in texts.items()]).first()
    widths = {name: max(longest[name] or 0, len(name)) for name in columns}
    pads = {name: F.lpad if kinds[name] == "bigint" else F.rpad for name in columns}
    line = F.rtrim(F.concat_ws("  ", *[pads[name](text, widths[name], " ") for name, text in texts.items()]))
    heading = "  ".join(name.rjust(widths[name]) if pads[name] is F.lpad else name.ljust(widths[name]) for name in columns)
    return rows.withColumn("line", line), heading.rstrip()


def bank_file_name(run_date, suffix: str = FILE_SUFFIX) -> str:
    return f"DS_{ddmmyyyy(as_date(run_date))}{suffix}"


def bank_file_name_col(run_date: F.Column, suffix: str = FILE_SUFFIX) -> F.Column:
    return F.concat(F.lit("DS_"), F.date_format(run_date, "ddMMyyyy"), F.lit(suffix))


def summary_file_name_col(report_date: F.Column) -> F.Column:
    return F.concat(F.lit("BankingSummary_"), F.date_format(report_date, "ddMMyyyy"), F.lit(REPORT_SUFFIX))


def fraud_file_name(report_date, suffix: str = REPORT_SUFFIX) -> str:
    return f"FraudReport_{ddmmyyyy(as_date(report_date))}{suffix}"


def _doc(file_name: F.Column, line_no: F.Column, line: F.Column) -> list[F.Column]:
    return [file_name.alias("file_name"), line_no.cast("long").alias("line_no"), line.alias("line")]


def bank_header(batch: DataFrame, variables: dict, organisation=None) -> DataFrame:
    """Line 1 of each bank file: the type 0 record. ``batch`` carries file_name and run_date.

    Without ``organisation`` the batch also carries the payer's ``payer_title`` and ``payer_bsb``.
    """
    title, bsb = F.col("payer_title"), F.col("payer_bsb")
    if organisation is not None:
        title, bsb = F.lit(organisation.account_title), F.lit(organisation.bsb)
    files = batch.select("file_name", "run_date", title.alias("payer_title"), bsb.alias("payer_bsb")).distinct()
    line = F.concat(
        F.lit("0"),
        blanks(17),
        fit_text_strict(F.lit(variables["REELSEQUENCE"]), 2, "REELSEQUENCE"),
        fit_text_strict(F.lit(variables["FICODE"]), 3, "FICODE"),
        blanks(7),
        fit_left(F.col("payer_title"), 26),
        six_digit_bsb(F.col("payer_bsb")),
        fit_text_strict(F.lit(variables["HEADERDESCRIPTION"]), 12, "HEADERDESCRIPTION"),
        F.date_format("run_date", "ddMMyy"),
        blanks(40),
    )
    return files.select(*_doc(F.col("file_name"), F.lit(1), line))


def detail_line(variables: dict | None = None) -> F.Column:
    """The 120-character type 1 record of one settlement row."""
    trace = F.col("trace") if variables is None else F.lit(variables["TRACE"])
    remitter = F.col("remitter") if variables is None else F.lit(variables["REMITTER"])
    gst = F.col("gst") if variables is None else F.lit(variables["GST"])
    return F.concat(
        F.lit("1"),
        format_bsb(six_digit_bsb(F.col("bsb"))),
        zero_pad_text_strict(F.col("account_nr"), 9, "account_nr"),
        blanks(1),
        zero_pad_number(F.col("tran_code"), 2, "tran_code"),
        zero_pad_number(F.col("settle_cents"), 10, "settle_cents"),
        fit_left(F.col("account_title"), 32, upper=True),
        fit_text_strict(F.col("bank_flag"), 3, "bank_flag"),
        fit_text_strict(F.col("lodgement_nr"), 15, "lodgement_nr"),
        fit_text_strict(trace, 16, "TRACE"),
        fit_text_strict(remitter, 16, "REMITTER"),
        fit_text_strict(gst, 8, "GST"),
    )


def bank_details(batch: DataFrame) -> DataFrame:
    """One type 1 record per credit and debit; line_no = seq + 1."""
    return batch.select(*_doc(F.col("file_name"), F.col("seq") + 1, detail_line()))


def bank_footer(batch: DataFrame, variables: dict) -> DataFrame:
    """The type 7 record of each bank file with its control totals, after one line for every record."""
    totals = batch.groupBy("file_name").agg(
        F.coalesce(F.sum(F.when(F.col("tran_code") == CREDIT_CODE, F.col("settle_cents"))), F.lit(0)).alias("_credit"),
        F.coalesce(F.sum(F.when(F.col("tran_code") == DEBIT_CODE, F.col("settle_cents"))), F.lit(0)).alias("_debit"),
        F.count(F.lit(1)).alias("_records"),
    )
    line = F.concat(
        F.lit("7"),
        fit_text_strict(F.lit(variables["FILLER"]), 7, "FILLER"),
        blanks(12),
        zero_pad_number(F.col("_credit") - F.col("_debit"), 10, "net total"),
        zero_pad_number(F.col("_credit"), 10, "credit total"),
        zero_pad_number(F.col("_debit"), 10, "debit total"),
        blanks(24),
        zero_pad_number(F.col("_records"), 6, "record count"),
        blanks(40),
    )
    return totals.select(*_doc(F.col("file_name"), F.col("_records") + 2, line))


def bank_file(batch: DataFrame, variables: dict, organisation=None) -> DataFrame:
    """Header, credits, debit and footer of every file in ``batch``; empty batch, no lines."""
    return bank_header(batch, variables, organisation).unionByName(bank_details(batch)).unionByName(bank_footer(batch, variables))


def with_file(batch: DataFrame, run_date, suffix: str = FILE_SUFFIX) -> DataFrame:
    """A single run's batch tagged with its bank file name and run date."""
    d = as_date(run_date)
    return batch.withColumn("file_name", F.lit(bank_file_name(d, suffix))).withColumn("run_date", F.lit(d))


def banking_summary(spark: SparkSession, settlements: DataFrame, report_date) -> DataFrame:
    """The daily banking summary of ``report_date`` over the given settlement records.

    The report is produced even when the day has no records.
    """
    day = as_date(report_date)
    ranked = ranked_by_day(created_between(settlements, day, day))
    return banking_summaries(checkpointed(summary_lines(ranked, dates_between(spark, day, day, "report_date"))))


def banking_summaries(lines: DataFrame) -> DataFrame:
    """One banking summary per date of ``lines``, the stored rows of :func:`summary_lines`, totals last.

    The totals row also brings the lines above the table and the one below it.
    """
    day = F.col("report_date")
    printed, heading = with_table_lines(lines, [c for c in lines.columns if c != "report_date"])
    at = F.col("line_order") + 2
    own = F.struct(at.alias("line_no"), F.col("line"))
    frame = [
        F.struct(F.lit(1).cast("long").alias("line_no"), F.concat(F.lit("banking_summary "), day.cast("string")).alias("line")),
        F.struct(F.lit(2).cast("long").alias("line_no"), F.lit(heading).alias("line")),
        own,
        F.struct((at + 1).alias("line_no"), F.concat(F.lit("bank_file "), bank_file_name_col(day)).alias("line")),
    ]
    texts = F.when(F.col("line_kind") == "total", F.array(*frame)).otherwise(F.array(own))
    return printed.select(summary_file_name_col(day).alias("file_name"), F.inline(texts))


def ordered_offsets(keys: DataFrame, key: str, size: str, group: str | None = None) -> DataFrame:
    """``([group,] key, offset)``: the sum of ``size`` over all smaller keys (of the same group),
    computed without sending the keys through one task.

    Keys are range-partitioned and pinned with a checkpoint; each partition numbers its own
    keys, and the per-partition totals (at most one row per partition and group, a proven
    small broadcast) give each partition its starting offset.
    """
    groups = [group] if group else []
    cols = groups + [key]
    ranged = checkpointed(keys.select(*cols, size).repartitionByRange(*cols).withColumn("_pid", F.spark_partition_id()))
    part_by = ["_pid"] + groups
    before = Window.partitionBy(*part_by).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(*cols, "_pid", F.coalesce(F.sum(size).over(before), F.lit(0)).alias("_local"))
    parts = ranged.groupBy(*part_by).agg(F.sum(size).alias("_total"))
    part_before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select(*part_by, F.coalesce(F.sum("_total").over(part_before), F.lit(0)).alias("_base"))
    return local.join(F.broadcast(bases), part_by).select(*cols, (F.col("_base") + F.col("_local")).cast("long").alias("offset"))


def fraud_part_names(report_date, parts: int) -> list[str]:
    """File names of a fraud report split into ``parts`` files (one name when not split)."""
    name = fraud_file_name(report_date)
    if parts == 1:
        return [name]
    stem, dot, ext = name.rpartition(".")
    return [f"{stem}_{k + 1:04d}of{parts:04d}{dot}{ext}" for k in range(parts)]


def fraud_report(spark: SparkSession, trail: DataFrame, report_date, parts: int = 1) -> DataFrame:
    """The fraud report: banner, every row of each flagged card in card order, trailer.

    The table shows the columns of the fraud trail, cards by card id. The report grows with the ledger, so
    ``parts`` > 1 splits it by a hash of the card id into that many complete reports, each written by its
    own task. ``trail`` is read several times, so it should be stored first.
    """
    names = fraud_part_names(report_date, parts)
    printed, heading = with_table_lines(trail, trail.columns)
    part = F.pmod(F.xxhash64("card_id"), F.lit(parts)) + 1
    tagged = printed.withColumn("file_name", F.element_at(F.array(*map(F.lit, names)), part.cast("int")))
    offsets = ordered_offsets(tagged.groupBy("file_name", "card_id").agg(F.count(F.lit(1)).alias("_n")), "card_id", "_n", group="file_name")
    head = [f"fraud_report {as_date(report_date)}", heading]
    body = tagged.join(offsets, ["file_name", "card_id"]).select(
        *_doc(F.col("file_name"), F.col("offset") + F.col("position") + len(head), F.col("line"))
    )
    held = tagged.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("card_id").alias("cards"))
    files = spark.createDataFrame([(n,) for n in names], "file_name string").join(held, "file_name", "left").na.fill(0)
    last = F.concat(F.col("rows").cast("string"), F.lit(" rows of "), F.col("cards").cast("string"), F.lit(" cards"))
    numbers = [F.lit(n) for n in range(1, len(head) + 1)] + [F.col("rows") + len(head) + 1]
    frame = [F.struct(n.cast("long").alias("line_no"), text.alias("line")) for n, text in zip(numbers, [*map(F.lit, head), last])]
    return body.unionByName(files.select("file_name", F.inline(F.array(*frame))))


def replaced_parts(spark: SparkSession, report_date, parts: int, present: list[str]) -> DataFrame:
    """A line for each file of an earlier fraud report of that date that the new one has no content for.

    ``present`` names the files of the folder. So a report may grow or shrink, and shows each record once.
    """
    names = fraud_part_names(report_date, parts)
    stem = fraud_file_name(report_date).rpartition(".")[0]
    old = [n for n in present if n.startswith(stem) and n not in names]
    return spark.createDataFrame([(n, 1, f"replaced by {names[0]}") for n in old], "file_name string, line_no bigint, line string")
