"""Column expressions: experience parsing, cost formatting and skill tokens."""

import pytest
from pyspark.sql import functions as F

from jobscope.functions import skill_tokens, years_exp_max, years_exp_min
from jobscope.operators.clustering import format_cost

YEARS = [
    ("1-3 Yrs of Exp", 1, 3),
    ("10-15 Yrs of Exp", 10, 15),
    ("5+ Yrs of Exp", 5, None),
    ("null Yrs of Exp", 0, None),
    ("3 Yrs of Exp", 0, None),
    ("7+", None, None),
    ("3-5+ Yrs", None, None),
    ("entry-level", None, None),
    ("-3", None, 3),
    ("2 - 4 Yrs", None, None),
    ("1.5-3 Yrs", 1, 3),
    ("99999999999+ Yrs", None, None),
    (" 1-3 Yrs", None, 3),
    ("١-٣ Yrs of Exp", None, None),
    ("+4+ Yrs", 4, None),
    ("", 0, None),
]


@pytest.mark.parametrize("text,low,high", YEARS)
def test_years_exp(spark, text, low, high):
    row = spark.createDataFrame([(text,)], "YearsExp string").select(
        years_exp_min("YearsExp").alias("lo"), years_exp_max("YearsExp").alias("hi")
    ).first()
    assert (row["lo"], row["hi"]) == (low, high)


def test_years_exp_null(spark):
    row = spark.createDataFrame([(None,)], "YearsExp string").select(years_exp_min("YearsExp").alias("lo")).first()
    assert row["lo"] is None


@pytest.mark.parametrize(
    "value,text",
    [(4872471.57, "4,872,471.57"), (1.7, "1.7"), (0.0, "0"), (1234.0, "1,234"), (2.0005, "2.001"), (999.9996, "1,000")],
)
def test_format_cost(spark, value, text):
    row = spark.createDataFrame([(value,)], "w double").select(format_cost(F.col("w")).alias("t")).first()
    assert row["t"] == text


@pytest.mark.parametrize(
    "skills,tokens",
    [("SQL, Excel", ["SQL", " Excel"]), ("", [""]), ("a,,b,", ["a", "", "b", ""]), ("x", ["x"]), (" , ", [" ", " "])],
)
def test_skill_tokens_round_trip(spark, skills, tokens):
    row = spark.createDataFrame([(skills,)], "Skills string").select(skill_tokens("Skills").alias("t")).first()
    assert row["t"] == tokens
    assert ",".join(row["t"]) == skills
