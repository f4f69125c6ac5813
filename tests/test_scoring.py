"""Batch scoring, payload round trips and malformed payloads."""

from __future__ import annotations

import subprocess
import sys
import json

import pytest
from hypothesis import strategies as st
from quillstack.operators import scoring
from quillstack.plans import presets as P


def test_nulls_reach_the_scorer(spark):
    df = spark.createDataFrame([("n", None, None, None, None, None, None, None, None)],
                               "Name string, " + ", ".join(f"{f} string" for f in P.PAYLOAD_FIELDS))
    out = scoring.batch_score(df, scoring.filled_field_scorer(P.HOUSES), P.PAYLOAD_FIELDS, ["Name"]).first()
    assert out["prediction"] == P.HOUSES[0]


_values = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))


def test_a_failing_scorer_is_called_once(tmp_path):
    # A session of its own, since the number of task attempts is fixed at its start.
    program = """
import sys
from pyspark.sql import SparkSession
from quillstack.operators import scoring
spark = (SparkSession.builder.master("local[2,4]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", sys.argv[1] + "/warehouse").getOrCreate())
def broken(rows, log=sys.argv[1] + "/calls"):
    with open(log, "a") as file:
        file.write("called\\n")
    raise RuntimeError("model unavailable")
try:
    scoring.score_all_or_fail(spark.createDataFrame([("x", "y")], "Name string, a string").coalesce(1), broken, ["a"], ["Name"])
except scoring.ScorerFailedError as error:
    print("failed:", error)
"""
    done = subprocess.run([sys.executable, "-c", program, str(tmp_path)], check=True, capture_output=True, text=True)
    assert "model unavailable" in done.stdout
    assert (tmp_path / "calls").read_text() == "called\n"


def test_scoring_stops_soon_after_an_error(spark, tmp_path):
    import time
    from uuid import uuid4

    from quillstack.operators import scoring as ops

    def failing(features):
        (tmp_path / uuid4().hex).touch()
        time.sleep(0.3)
        raise ValueError("no model")

    rows = spark.range(1000).selectExpr("CAST(id AS STRING) AS Name", "'x' AS Wand").repartition(200)
    with pytest.raises(ops.ScorerFailedError, match="ValueError: no model"):
        ops.score_all_or_fail(rows, failing, ["Wand"], ["Name"])
    assert 1 <= len(list(tmp_path.iterdir())) <= 60
