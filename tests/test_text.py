from pyspark.sql import functions as F

from kiln.functions import text


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr.alias("o")).first()["o"]


def test_split_fields_drops_trailing_empty_fields(spark):
    cases = {
        "a,b,c": ["a", "b", "c"],
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
        ",,,": [],
        "": [],
        "  ": ["  "],
        " 12 , x ,": [" 12 ", " x "],
    }
    for value, expected in cases.items():
        assert _one(spark, text.split_fields(F.col("v"), ","), value) == expected, value


def test_split_fields_pipe_and_null(spark):
    assert _one(spark, text.split_fields(F.col("v"), "|"), "1|a||") == ["1", "a"]
    assert _one(spark, text.split_fields(F.col("v"), "|"), None) is None


def test_int32_text_is_strict(spark):
    good = {"0": 0, "-12": -12, "007": 7, "2147483647": 2147483647}
    bad = ["2147483648", "+5", "1.0", "", " 1", "١٢", "12\n", "abc"]
    for value, expected in good.items():
        assert _one(spark, text.parse_int32(F.col("v")), value) == expected
    for value in bad:
        assert _one(spark, text.parse_int32(F.col("v")), value) is None, value


def test_digit_runs_and_overflow(spark):
    assert _one(spark, text.digit_runs(F.col("v")), "a12b003,99999999999999999999") == [12, 3, None]
    assert _one(spark, text.digit_runs(F.col("v")), "no digits") == []


def test_anchor_hrefs_only_lower_case_double_quoted_first_attribute(spark):
    html = ('<a href="/x">x</a><A HREF="/up">u</A><a href=\'/single\'>s</a>'
            '<a class="c" href="/second">c</a><a\nhref="/newline">n</a><a href="">e</a><a href="/x">again</a>')
    assert _one(spark, text.anchor_hrefs(F.col("v")), html) == ["/x", "/newline", "", "/x"]


def test_length_bucket_counts_code_points(spark):
    assert _one(spark, text.char_length_bucket(F.col("v"), 6), "星海远征,125") == 2
    assert _one(spark, text.char_length_bucket(F.col("v"), 6), "😀😀") == 2


def test_tokens_and_prefixes(spark):
    assert _one(spark, text.nonempty_tokens_joined(F.col("v")), "  a  b c ") == "a,b,c"
    assert _one(spark, text.nonempty_tokens_joined(F.col("v")), "   ") == ""
    assert _one(spark, text.substring_before(F.col("v"), "/"), "name/alias,5") == "name"
    assert _one(spark, text.substring_before(F.col("v"), "/"), "plain") == "plain"
