import datetime as dt

from pyspark.sql import functions as F

from uptake.functions import text as X
from uptake.functions.periods import era_by_date, era_by_year, term_by_year, term_level
from uptake.sources.names import normalize_name, normalized_names


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def test_clean_snippet_example(spark):
    raw = "<mark><em>Fair</em></mark>&hellip;&nbsp;low-income (a) [b]"
    assert one(spark, X.clean_snippet("v"), raw) == "Fair low income a b"


def test_clean_snippet_keeps_ascii_range_and_drops_accents(spark):
    assert one(spark, X.clean_snippet("v"), "café “quoted” a_b^c `d` x\\y") == "caf quoted a_b^c `d` x\\y"
    # Tag removal is case-sensitive: upper-case tags stay, their slashes become spaces.
    assert one(spark, X.clean_snippet("v"), "<MARK><EM>EJ</EM></MARK>") == "<MARK><EM>EJ< EM>< MARK>"
    assert one(spark, X.clean_snippet("v"), "   ") == ""
    assert one(spark, X.clean_snippet("v"), None) is None


def test_parent_id(spark):
    assert one(spark, X.parent_id("v"), "AG-2020-0001-0042") == "AG-2020-0001"
    assert one(spark, X.parent_id("v"), "AG-2020-0001") == "AG-2020"
    assert one(spark, X.parent_id("v"), "no-digits-x") == "no-digits-x"


def test_normalize_name():
    assert normalize_name("agencyAcronym") == "agency_id"
    assert normalize_name("documentId") == "id"
    assert normalize_name("commentOnDocumentId") == "comment_on_id"
    assert normalize_name("frDocNum") == "fr_doc_num"
    assert normalize_name("document_type") == "document_type"
    assert normalize_name(normalize_name("docketId")) == "docket_id"


def test_normalized_names_collision():
    import pytest

    with pytest.raises(ValueError):
        normalized_names(["documentId", "id"])


def test_era_by_date_boundaries(spark):
    rows = [(dt.date(2017, 1, 16),), (dt.date(2017, 1, 17),), (dt.date(2001, 1, 19),), (dt.date(2025, 1, 17),), (None,)]
    out = [r[0] for r in spark.createDataFrame(rows, "d date").select(era_by_date("d")).collect()]
    assert out == ["Obama", "Trump", "Clinton", "Harris", None]


def test_era_and_term_by_year(spark):
    rows = [(1992,), (1993,), (1995,), (2017,), (2024,), (2025,), (None,)]
    df = spark.createDataFrame(rows, "y int")
    out = df.select(era_by_year("y"), term_by_year("y"), term_level("y")).collect()
    assert [r[0] for r in out] == [None, "Clinton", "Clinton", "Trump", "Biden", None, None]
    assert [r[1] for r in out] == [None, "Clinton 1", "Clinton 2", "Trump", "Biden", None, None]
    assert [r[2] for r in out] == [None, 1, 2, 7, 8, None, None]


def test_pad_number_never_truncates(spark):
    assert one(spark, X.pad_number("v"), 5, "v int") == "05"
    assert one(spark, X.pad_number("v"), 100, "v int") == "100"


def test_format_percent_and_count(spark):
    df = spark.createDataFrame([(2002, 5091), (0, 0)], "a bigint, n bigint")
    out = df.select(X.format_percent("a", "n", 0.1).alias("p"), X.format_count("n").alias("c")).collect()
    assert out[0]["p"] == "39.3%" and out[0]["c"] == "5,091"
    assert out[1]["p"] is None


def test_replace_first_and_recode_chain(spark):
    assert one(spark, X.replace_first("v", "a", "b"), "aaa") == "baa"
    assert one(spark, X.replace_first("v", "(x)(y)", "$2$1"), "zxyxy") == "zyxxy"
    rules = [("federal", "Other Federal Agency"), ("federal credit union", "credit union")]
    assert one(spark, X.recode_chain("v", rules), "federal credit union") == "Other Federal Agency credit union"


def test_word_count_skips_punctuation(spark):
    df = spark.createDataFrame([("Hello , world -- 42 café!",), (None,), ("— —",)], "v string")
    assert [r[0] for r in df.select(X.word_count("v")).collect()] == [4, 0, 0]


def test_date_prefix(spark):
    df = spark.createDataFrame([("2020-02-03T05:00:00Z",), ("2020-02-30",), ("bad",), (None,)], "v string")
    assert [r[0] for r in df.select(X.date_prefix("v")).collect()] == [dt.date(2020, 2, 3), None, None, None]


def test_percent_text(spark):
    shares = spark.createDataFrame([(0.125,), (None,)], "s double")
    assert [r[0] for r in shares.select(X.percent_text("s", 1, "-")).collect()] == ["12%", "-"]
