"""The command line runs a job and writes its result."""

from faresettle import __main__ as cli


def test_job_names_cover_the_jobs():
    names = cli.job_names()
    assert {"daily_settlement", "fraud_report", "settlement_replay", "scan_feed"} <= set(names)


def test_run_a_job_to_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "month_end")
    cli.main(["month_end_settlement", "--tables", small_dir, "--param", "run_date=2025-12-31", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["merchant_id", "settle_cents", "txn_count"]
    assert written.count() > 0


def test_runs_share_a_store(spark, small_dir, tmp_path):
    def run(job, name, *more):
        out = str(tmp_path / name)
        cli.main([job, "--tables", small_dir, "--store", str(tmp_path / "store"), "--out", out, *more])
        return spark.read.parquet(out).collect()

    day = ["--param", "run_date=2025-12-31"]
    paid = run("daily_settlement", "first", *day)
    assert paid and run("daily_settlement", "again", *day) == []
    assert run("merchant_totals", "due", *day) == []
    listed = run("settlements_on_date", "listed", "--param", "report_date=2025-12-31")
    assert {r.lodgement_nr for r in paid} == {r.lodgement_nr for r in listed}


def test_write_a_report_as_text(spark, small_dir, tmp_path):
    cli.main(["banking_summary", "--tables", small_dir, "--files", str(tmp_path)])
    assert (tmp_path / "BankingSummary_14112025.txt").read_text().endswith("bank_file DS_14112025_AWP.dat\n")
