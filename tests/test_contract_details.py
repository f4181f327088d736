"""Money without rounding, settings that do not fit their field, ingest that appends, and shared storage."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from faresettle import jobs
from faresettle.functions.money import dollars_to_cents
from faresettle.functions.text import fit_text_strict, six_digit_bsb
from faresettle.operators.config import ConfigurationError, paying_organisation
from faresettle.session import ensure_checkpoint_dir


def test_dollars_keep_every_decimal(spark):
    texts = [("0.12345",), ("200.00",), ("AUD",), (None,), ("1.000001000",)]
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(dollars_to_cents(F.col("t"))).collect()]
    assert got == [Decimal("12.3450"), Decimal("20000.0000"), None, None, Decimal("100.0001")]
    with pytest.raises(Exception, match="more than six decimals"):
        spark.createDataFrame([("0.1234567",)], "t string").select(dollars_to_cents(F.col("t"))).collect()


@pytest.mark.parametrize("width, field", [(2, "REELSEQUENCE"), (3, "FICODE"), (12, "HEADERDESCRIPTION"), (16, "REMITTER")])
def test_settings_are_never_cut(spark, width, field):
    with pytest.raises(Exception, match=field):
        spark.createDataFrame([("x" * (width + 1),)], "t string").select(fit_text_strict(F.col("t"), width, field)).collect()


@pytest.mark.parametrize("bsb", ["06200", "0620011", None])
def test_bsb_must_have_six_characters(spark, bsb):
    with pytest.raises(Exception, match="bsb"):
        spark.createDataFrame([(bsb,)], "t string").select(six_digit_bsb(F.col("t"))).collect()


@pytest.mark.parametrize("ids", [[], ["1", "1"], ["2"]])
def test_paying_organisation_must_match_once(spark, ids):
    settings = spark.createDataFrame([("VARIABLE", "ORGID", "1", "Y")], "kind string, code string, value string, active string")
    organisations = spark.createDataFrame([(i, "1", "1", "x") for i in ids], "org_id string, bsb string, account_nr string, account_title string")
    with pytest.raises(ConfigurationError):
        paying_organisation(organisations, settings)


def test_cluster_needs_shared_storage():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(RuntimeError, match="shared storage"):
        ensure_checkpoint_dir(Session())
