"""Cleaning rules on hand-built roster rows (values made up for the test)."""

from __future__ import annotations

import pytest

from quillstack.operators import cleaning
from quillstack.plans import presets as P
from quillstack.plans.roster import clean_entities_frame, clean_for_scoring_frame, light_clean_frame
from quillstack.sources.files import ROSTER_COLUMNS

NBSP = "\u00a0"


def row(**values):
    base = {c: "x" for c in ROSTER_COLUMNS}
    base.update({"Id": "1", "Name": "Ann Bee Cee", "House": "Ashcombe", "Birth": "1 March 1980"})
    base.update(values)
    return tuple(base[c] for c in ROSTER_COLUMNS)


@pytest.fixture
def make(spark):
    def build(*rows):
        schema = ", ".join(f"`{c}` string" for c in ROSTER_COLUMNS)
        return spark.createDataFrame(list(rows), schema)
    return build


def test_house_filter_runs_before_trim(make):
    df = make(row(House=" Ashcombe"), row(House="ashcombe"), row(House=None), row(House="Corvelle "),
              row(House="Corvelle"))
    out = clean_entities_frame(df).collect()
    assert [r["House"] for r in out] == ["Corvelle"]


def test_markers_whole_value_after_trim(make):
    df = make(row(Wand=" None "), row(Wand="unknown"), row(Wand="None" + NBSP), row(Wand="Unknown"),
              row(Species="Unknown"), row(Wand="None of it"))
    out = clean_entities_frame(df).collect()
    assert [r["Wand"] for r in out] == [None, "unknown", "None" + NBSP, None, "x", "None of it"]
    assert out[4]["Species"] == "Unknown"


def test_gender_fix_needs_trimmed_name(make):
    df = make(row(Name="  Quillon Abernathe Yarrowby ", Gender="Female"), row(Name="quillon abernathe yarrowby",
                                                                              Gender="Female"))
    out = clean_entities_frame(df).collect()
    assert [r["Gender"] for r in out] == ["Male", "Female"]
    assert out[0]["Name"] == "Quillon Abernathe Yarrowby"


def test_skills_marker_does_not_null_house_in_main_recipe(make):
    out = clean_entities_frame(make(row(Skills="None"))).first()
    assert out["Skills"] is None and out["House"] == "Ashcombe"


def test_null_when_alone_fires_on_raw_rows(make):
    df = make(row(Skills="None"), row(Skills=" None "), row(House="Unknown"), row(Skills=None))
    out = cleaning.null_when(df, "House", {"House": ["Unknown"], "Skills": ["None"]}).collect()
    assert [r["House"] for r in out] == [None, "Ashcombe", None, "Ashcombe"]


def test_trim_keeps_tabs_and_nbsp_and_is_idempotent(make):
    df = make(row(Job="  a\tb " + NBSP + " "), row(Job="   "))
    once = cleaning.trim_columns(df, ["Job"])
    twice = cleaning.trim_columns(once, ["Job"])
    assert [r["Job"] for r in once.collect()] == ["a\tb " + NBSP, ""]
    assert once.collect() == twice.collect()


def test_light_cleaning_placeholder_keeps_nulls(make):
    df = make(row(Patronus="None"), row(Patronus=" None "), row(Patronus=None), row(Patronus="Unknown"))
    out = light_clean_frame(df).collect()
    assert [r["Patronus"] for r in out] == ["null", " None ", None, "null"]
    assert "Name" not in out[0].asDict()


def test_scoring_recipe_keeps_every_row(make):
    df = make(row(House=None), row(House="elsewhere"), row(Skills="Unknown"))
    out = clean_for_scoring_frame(df)
    assert out.columns == P.SCORING_CLEAN_COLUMNS
    assert out.count() == 3
    assert out.collect()[2]["Skills"] is None


def test_main_recipe_columns(make):
    assert clean_entities_frame(make(row())).columns == P.CLEAN_COLUMNS
