"""Physical-plan checks: cleaning stays inside the scan's stage with pushed
filters and no Python; counts combine map-side."""

from __future__ import annotations

import shutil
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from quillstack.plans import dialogue, roster, signs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_no_shuffle_no_python_and_pushes_the_house_filter(spark, sf001):
    for job in (roster.clean_entities, roster.clean_for_scoring, roster.clean_dates):
        plan = plan_of(job(spark, sf001))
        assert "Exchange" not in plan
        assert "EvalPython" not in plan
    assert "PushedFilters: [In(House" in plan_of(roster.clean_entities(spark, sf001))


def test_flagship_prunes_columns_and_aggregates_partially(spark, sf001):
    plan = plan_of(signs.sign_distribution(spark, sf001))
    assert "ReadSchema: struct<House:string,Birth:string>" in plan
    assert plan.count("HashAggregate") == 2 and plan.count("Exchange") == 1


def test_preview_is_a_bounded_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(dialogue.preview_rows(spark, sf001))


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    import datetime as dt

    from quillstack.operators import features as feat
    from quillstack.sources import catalog

    # Made-up versions: key "hot" holds a third of all rows.
    base = dt.datetime(2026, 1, 1)
    rows = [("hot" if i % 3 == 0 else f"k{i}", f"v{i}", base + dt.timedelta(minutes=i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "Id string, v string, at timestamp").repartition(8)
    newest = catalog.newest_per_key(df, ["Id"], "at")
    plan = plan_of(newest)
    # One exchange for the made-up repartition, one for the aggregation.
    assert "partial_max" in plan and plan.count("Exchange") == 2
    got = {r["Id"]: r["v"] for r in newest.collect()}
    assert got["hot"] == "v2997" and len(got) == 2001

    usable, conflicts = feat.split_key_conflicts(df.select("Id", "v"), "Id")
    assert "partial_min" in plan_of(usable)
    assert {r["Id"] for r in conflicts.collect()} == {"hot"}
    assert usable.count() == 2000


def test_a_replaced_table_is_checked_and_read_anew(spark, sf001, tmp_path):
    from quillstack.plans import roster, updates
    from quillstack.sources.files import MissingColumnsError

    for table in ("roster", "roster_updates"):
        shutil.copyfile(f"{sf001}/{table}.parquet", tmp_path / f"{table}.parquet")
    before = updates.roster_updates_upsert(spark, str(tmp_path)).count()
    table = pq.read_table(tmp_path / "roster.parquet")
    untouched = set(table["Id"].to_pylist()) - set(pq.read_table(tmp_path / "roster_updates.parquet")["Id"].to_pylist())
    changed = table.set_column(table.schema.get_field_index("Job"), "Job", pa.array(["Archivist"] * table.num_rows))
    pq.write_table(changed, tmp_path / "roster.parquet")
    spark.catalog.clearCache()
    after = updates.roster_updates_upsert(spark, str(tmp_path))
    assert after.count() == before
    assert after.where(after.exported_at.isNull() & (after.Job == "Archivist")).count() == len(untouched)
    pq.write_table(changed.drop_columns(["Wand"]), tmp_path / "roster.parquet")
    with pytest.raises(MissingColumnsError):
        roster.roster_read(spark, str(tmp_path))
