"""Birth dates as ranges of days, so that characters can be ordered by age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quillstack.functions.date_ranges import with_date_range
from quillstack.plans.roster import read_roster


def birth_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, stored Birth, and the first and last day it can mean, for every roster row."""
    return with_date_range(read_roster(spark, data_dir).select("Id", "Birth"), "Birth", "earliest", "latest")
