"""Edge cases of the text functions, on small rows built here."""

from __future__ import annotations

import pytest

from reelsift.functions import text as T

STOP = ["the", "and", "of", "a", "not", "y", "don't"]


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "x string").select(expr("x").alias("o")).first()[0]


@pytest.mark.parametrize("raw,expected", [
    ("A GREAT film", "great film"),
    ("Great film.", "great"),
    ("don't watch 2 films", "watch films"),
    ("good<br />plot", "goodplot"),
    ("Fine.<br /><br />Nice cast", "cast"),
    ("x < y z", "x z"),
    ("café &amp; crème", "café crème"),
    ("nice [spoiler here] cast", "nice cast"),
    ("[a [b] c] plot", "plot"),
    ("visit http://x.io/a today", "visit today"),
    ("HTTP://x.io http link", "http link"),
    ("good plot", "good plot"),
    ("good　plot fine", "good plot fine"),
    ("not good", "good"),
    ("the and of", ""),
    ("<!-- hidden --> shown <script>var x</script> <STYLE>p{}</STYLE>text", "shown text"),
    (None, None),
])
def test_clean_text(spark, raw, expected):
    assert one(spark, lambda c: T.clean_text(c, STOP), raw) == expected


def test_clean_keep_case_lowercases_to_clean(spark):
    raw = "The GREAT Café said Zoë: Bravo!"
    kept = one(spark, lambda c: T.clean_text(c, STOP, keep_case=True), raw)
    low = one(spark, lambda c: T.clean_text(c, STOP), raw)
    assert kept == "GREAT Café said"
    assert kept.lower() == low


@pytest.mark.parametrize("raw,expected", [
    ("good<br />plot", "goodplot"),
    ("x < y", "x < y"),
    ("café &amp; crème", "café & crème"),
    ("&amp;lt;", "&lt;"),
    ("a <tag without end", "a <tag without end"),
    ("&quot;q&quot; &#39;s&apos; &copy; &middot;", "\"q\" 's' © ·"),
])
def test_strip_html(spark, raw, expected):
    assert one(spark, T.strip_html, raw) == expected


def test_strip_brackets_and_urls(spark):
    assert one(spark, T.strip_brackets, "[a [b] c] plot") == " c] plot"
    assert one(spark, T.strip_brackets, "open [ and ] close ]") == "open  close ]"
    assert one(spark, T.strip_urls, "visit http://a.io today") == "visit  today"
    assert one(spark, T.strip_urls, "xhttps://a b") == "x b"
    assert one(spark, T.strip_urls, "HTTP://X") == "HTTP://X"


@pytest.mark.parametrize("raw,expected", [
    ("8/10", 8), ("10/10", 10), ("007/10", 7), ("7.5/10", 5), ("3/100", 3),
    ("on 9/10/2019", 9), ("0/10 then 9/10", None), ("11/10", None), ("8 / 10", None),
    ("99999999999/10", None), ("８/10", None), ("no rating", None), (None, None),
])
def test_extract_rating(spark, raw, expected):
    assert one(spark, T.extract_rating, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ('I watched "Blue Hour" and saw "Red"', "Blue Hour"),
    ('a review "Blue Hour"', "Blue Hour"),
    ('Watched "Blue Hour"', None),
    ('movie: "Blue Hour"', None),
    ('I saw "Blue\nHour"', None),
    ('film "" and "X"', '" and '),
    ('I saw "' + "x" * 1001 + '" and saw "Y"', None),
])
def test_extract_title(spark, raw, expected):
    assert one(spark, T.extract_title, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("directed by Ada Stone.", "Ada Stone"),
    ("directed by Ada Stone The end", "Ada Stone The"),
    ("directed by Cy McAdams", "Cy Mc"),
    ("directed by René Blanc", "Ren"),
    ("Directed by Ada Stone", None),
    ("directed by J. Doe", None),
    ("directed by nobody, directed by Al Bo", "Al Bo"),
])
def test_extract_director(spark, raw, expected):
    assert one(spark, T.extract_director, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("positive", "positive"), (" Negative\t", "negative"), ("POSITIVE ", "positive"),
    ("pos", None), ("1", None), ("neutral", None), ("", None), (None, None),
])
def test_normalize_label(spark, raw, expected):
    assert one(spark, T.normalize_label, raw) == expected


def test_text_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("A <b>GREAT</b> film 8/10",)], "x string").select(
        T.clean_text("x", STOP).alias("c"), T.extract_rating("x").alias("r"),
        T.extract_title("x").alias("t"), T.extract_director("x").alias("d"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_director_in_a_very_long_run_of_names(spark):
    names = " ".join(["Anna"] * 8000)
    assert one(spark, T.extract_director, f"directed by {names}, they say") == names
