"""Command line: run one job over a tables folder.

    python -m faresettle JOB --tables DIR [--store DIR] [--param name=value ...]
                         [--out PATH | --files DIR] [--master URL]

The result is written as Parquet to ``--out``, or its first rows are shown; ``--files`` writes
reports and bank files as text, one file per name. With ``--store``, a daily run continues from
what earlier runs left there, and every other job sees their work. Parameters are passed to the
job by keyword (dates as ``yyyy-MM-dd``, whole numbers as integers).
"""

from __future__ import annotations

import argparse
import inspect

from faresettle import jobs
from faresettle.plans.daily import SettledTables, SettlementStore
from faresettle.session import build_session
from faresettle.sources.documents import write_documents
from faresettle.sources.tables import Tables


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m faresettle", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], help="job keyword as name=value")
    parser.add_argument("--store", help="folder that keeps the state of daily runs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--files", help="write the documents of the result into this folder")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)
    tables = Tables(spark, args.tables)
    if args.store:
        tables = SettledTables(tables, SettlementStore(spark, args.store))
    result = getattr(jobs, args.job)(spark, tables, **{k: _value(v) for k, v in params.items()})
    if args.files:
        print("\n".join(write_documents(result, args.files)))
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
