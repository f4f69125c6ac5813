"""Keyed tables, lookups, training sets and publishing."""

from __future__ import annotations

import pytest

from conftest import rows_of
from quillstack.operators import features as feat
from quillstack.sources import catalog


@pytest.fixture
def people(spark):
    return spark.createDataFrame(
        [("a", "leo"), ("b", "aries"), ("c", None)], "Name string, Astro string"
    )


def test_keyed_table_rejects_null_and_repeated_keys(spark, people):
    with pytest.raises(catalog.KeyViolationError):
        catalog.create_keyed_table(people.union(people.limit(1)), "t_keys", "dup", ["Name"], "test")
    assert not catalog.table_exists(spark, "t_keys", "dup")
    nulls = spark.createDataFrame([(None, "leo")], "Name string, Astro string")
    with pytest.raises(catalog.KeyViolationError):
        catalog.create_keyed_table(nulls, "t_keys", "nulls", ["Name"], "test")


def test_failed_overwrite_keeps_old_rows_and_key(spark, people):
    catalog.create_keyed_table(people, "t_over", "signs", ["Name"], "first")
    bad = spark.createDataFrame([("z", "leo"), ("z", "virgo")], "Name string, Astro string")
    with pytest.raises(catalog.KeyViolationError):
        catalog.overwrite_keyed_table(bad, "t_over", "signs", "second")
    assert rows_of(spark.table("t_over.signs")) == rows_of(people)
    good = spark.createDataFrame([("z", "leo")], "Name string, Astro string")
    catalog.overwrite_keyed_table(good, "t_over", "signs", "third")
    assert rows_of(spark.table("t_over.signs")) == [("z", "leo")]
    assert catalog.declared_key(spark, "t_over", "signs") == ["Name"]
    assert catalog.table_properties(spark, "t_over", "signs")[catalog.NOTE_PROPERTY] == "third"


def test_publish_twice_leaves_one_copy(spark, people):
    catalog.publish(people, "t_pub_new_ns", "p", "one")
    catalog.publish(people, "t_pub_new_ns", "p", "two")
    assert spark.table("t_pub_new_ns.p").count() == 3
    assert catalog.table_properties(spark, "t_pub_new_ns", "p")[catalog.NOTE_PROPERTY] == "two"


def test_lookup_keeps_rows_and_misses_are_null(spark, people):
    base = spark.createDataFrame([("a", 1), ("a", 2), ("zz", 3), (None, 4)], "Name string, n int")
    out = feat.feature_lookup(base, people, ["Name"], ["Astro"])
    assert rows_of(out) == rows_of(spark.createDataFrame(
        [("a", 1, "leo"), ("a", 2, "leo"), ("zz", 3, None), (None, 4, None)], "Name string, n int, Astro string"))


def test_lookup_rejects_clashing_feature_name(spark, people):
    base = spark.createDataFrame([("a", "x")], "Name string, Astro string")
    with pytest.raises(feat.FeatureClashError):
        feat.feature_lookup(base, people, ["Name"], ["Astro"])


def test_training_set_needs_label_and_allows_key_as_label(spark, people):
    catalog.create_keyed_table(people, "t_ts", "signs", ["Name"], "signs")
    base = spark.createDataFrame([("a", "Corvelle")], "Name string, House string")
    lookups = [feat.FeatureLookup("t_ts.signs", ["Astro"], ["Name"])]
    with pytest.raises(feat.MissingLabelError):
        feat.create_training_set(spark, base, lookups, label="Missing")
    ts = feat.create_training_set(spark, base, lookups, label="Name")
    assert ts.load_df().collect()[0].asDict() == {"Name": "a", "House": "Corvelle", "Astro": "leo"}
    assert ts.feature_names == ["Astro"]


def test_key_split_and_conflict_report(spark):
    rows = spark.createDataFrame(
        [("a", "1"), ("a", "1"), ("b", "1"), ("b", "2"), (None, "1"), ("B", "3")], "Name string, v string"
    )
    usable, conflicts = feat.split_key_conflicts(rows, "Name")
    assert set(rows_of(usable)) == {("B", "3"), ("a", "1")}
    assert set(rows_of(conflicts)) == {(None, 1), ("b", 2)}
    report = feat.key_conflict_report(rows, "Name")
    assert set(rows_of(report)) == {(None, 1, 1), ("b", 2, 2)}


def test_upsert_is_idempotent_and_keeps_newest(spark):
    import datetime as dt

    t0, t1, t2 = (dt.datetime(2026, 1, d) for d in (1, 2, 3))
    seed = spark.createDataFrame([("1", "old", None), ("2", "keep", None)], "Id string, v string, at timestamp")
    ups = spark.createDataFrame([("1", "late", t0), ("1", "new", t2), ("1", "mid", t1), ("3", "added", t1)],
                                "Id string, v string, at timestamp")
    catalog.upsert_by_key(ups, "t_up", "rows", ["Id"], "merge", order="at", seed=seed)
    first = rows_of(spark.table("t_up.rows"))
    catalog.upsert_by_key(ups, "t_up", "rows", ["Id"], "merge again", order="at")
    assert rows_of(spark.table("t_up.rows")) == first
    assert [r[:2] for r in first] == [("1", "new"), ("2", "keep"), ("3", "added")]


def test_upsert_leaves_stored_files_alone(spark):
    seed = spark.createDataFrame([("1", "old"), ("2", "keep")], "Id string, v string")
    catalog.create_versioned_table(seed, "t_files", "rows", ["Id"], "seed")

    def files():
        stored = catalog.table_properties(spark, "t_files", "rows")[catalog.STORED_PROPERTY]
        found = spark.table(f"t_files.{stored}").select("_metadata.file_path", "_metadata.file_modification_time")
        return set(map(tuple, found.distinct().collect()))

    before = files()
    catalog.upsert_by_key(spark.createDataFrame([("1", "new"), ("3", "added")], "Id string, v string"), "t_files", "rows", ["Id"], "merge")
    assert before < files()
    assert rows_of(spark.table("t_files.rows")) == [("1", "new"), ("2", "keep"), ("3", "added")]


def test_an_upserted_table_keeps_its_key(spark, sf001):
    from quillstack.plans import roster, updates

    signs = updates.sign_feature_upsert(spark, sf001, "t_keyed")
    assert signs.count() == signs.select("Name").distinct().count()
    base = roster.clean_entities(spark, sf001).distinct()
    lookups = [feat.FeatureLookup("t_keyed.sign_features", ["Astro"], ["Name"])]
    assert feat.create_training_set(spark, base, lookups, label="House").load_df().count() == base.count()
    good = spark.createDataFrame([("z", "leo")], "Name string, Astro string")
    catalog.overwrite_keyed_table(good, "t_keyed", "sign_features", "replaced")
    assert rows_of(spark.table("t_keyed.sign_features")) == [("z", "leo")]
    catalog.upsert_by_key(spark.createDataFrame([("z", None), ("y", "leo")], "Name string, Astro string"), "t_keyed", "sign_features", ["Name"], "again")
    assert rows_of(spark.table("t_keyed.sign_features")) == [("y", "leo"), ("z", None)]


def test_versions_are_merged_after_many_upserts(spark, monkeypatch):
    monkeypatch.setattr(catalog, "MOST_VERSIONS", 3)
    catalog.create_versioned_table(spark.createDataFrame([("a", 0), ("b", 0)], "k string, v int"), "t_many", "rows", ["k"], "seed")
    for n in range(1, 10):
        catalog.upsert_by_key(spark.createDataFrame([("a", n)], "k string, v int"), "t_many", "rows", ["k"], f"upsert {n}")
        assert rows_of(spark.table("t_many.rows")) == [("a", n), ("b", 0)]
    props = catalog.table_properties(spark, "t_many", "rows")
    assert spark.table(f"t_many.{props[catalog.STORED_PROPERTY]}").select("_version").distinct().count() <= 4
    assert props[catalog.NOTE_PROPERTY] == "upsert 9" and catalog.declared_key(spark, "t_many", "rows") == ["k"]


def test_a_lookup_table_with_repeated_keys_is_refused(spark):
    catalog.publish(spark.createDataFrame([("a", "leo"), ("a", "virgo")], "Name string, Astro string"), "t_twice", "signs", "no key declared")
    base = spark.createDataFrame([("a", "x")], "Name string, House string")
    with pytest.raises(catalog.KeyViolationError):
        feat.create_training_set(spark, base, [feat.FeatureLookup("t_twice.signs", ["Astro"], ["Name"])], label="House")


def test_bucket_count_stays_under_sparks_limit(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "400000")
        assert catalog.default_buckets(spark) <= 100_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
