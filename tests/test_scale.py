"""Inputs that took time or rounds out of proportion before they took much data."""

import time

from pyspark.sql import functions as F
from txweave.operators import stars
from txweave.plans import report


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds, step = [], stars._small_star
    monkeypatch.setattr(stars, "_small_star", lambda *args: rounds.append(1) or step(*args))
    chain = spark.range(10_000).select("id", (F.col("id") + 1).alias("next"))
    found = stars.star_components(chain, "id", "next").agg(F.count(F.lit(1)), F.max("component")).first()
    assert tuple(found) == (10_001, 0) and len(rounds) <= 30


def test_long_sections_keep_their_blank_lines_last(spark):
    body = spark.range(1, 10_003).select("id", F.col("id").cast("string").alias("line")).withColumnRenamed("id", "line_no")
    lines = [r["line"] for r in report._section(2, body).orderBy("line_no").collect()]
    assert lines[1:-4] == [str(i) for i in range(1, 10_003)] and lines[-4:] == [""] * 4
