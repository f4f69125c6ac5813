"""How attributes relate to the house, and how far served ones have moved from those trained on."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.functions import dates, payload, text
from quillstack.plans import presets as P
from quillstack.plans.features import astro_training_table
from quillstack.plans.scoring import read_score_requests, utc_day

FEATURES = [c for c in P.PAYLOAD_FIELDS if c != "Birth"] + ["Astro"]


def association(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """Bias-corrected Cramér's V between ``label`` and each feature, and each pair of features taken together.

    One pass counts every value of all of them by label. From a value's counts it needs no more than their
    squares over the value's total, so a second sum per label gives chi-squared. NULL is a value;
    rows without a label are left out. The association is 0 where it can't be told: if a feature or
    the label has one value only, or another one in each row."""
    sets = [(a, None) for a in features] + list(combinations(features, 2))
    candidates = F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).cast("string").alias("feature_b"), F.col(a).alias("a"), (F.col(b) if b else F.lit(None).cast("string")).alias("b"))
        for a, b in sets
    ])
    names = ["feature_a", "feature_b"]
    counts = rows.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), F.explode(candidates).alias("of")).select("label", "of.*").groupBy(
        *names, "a", "b", "label"
    ).agg(F.count(F.lit(1)).alias("n"))
    # The labels of one value are few; their counts fit one row.
    values = counts.groupBy(*names, "a", "b").agg(F.collect_list(F.struct("label", "n")).alias("labels"), F.sum("n").alias("total"))
    per_label = values.select(*names, "total", F.inline("labels")).groupBy(*names, "label").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n") / F.col("total")).alias("squares")
    )
    sums = per_label.groupBy(*names).agg(
        F.sum("n").cast("double").alias("n"), F.count(F.lit(1)).alias("k"), F.sum(F.col("squares") / F.col("n")).alias("ratio")
    ).join(values.groupBy(*names).agg(F.count(F.lit(1)).alias("distinct_values")).withColumnsRenamed({c: f"_{c}" for c in names}),
           (F.col("feature_a") == F.col("_feature_a")) & F.col("feature_b").eqNullSafe(F.col("_feature_b")))
    n, r, k = F.col("n"), F.col("distinct_values"), F.col("k")
    excess = F.greatest(F.lit(0.0), F.col("ratio") - 1 - (r - 1) * (k - 1) / (n - 1))
    size = F.least(r - (r - 1) * (r - 1) / (n - 1), k - (k - 1) * (k - 1) / (n - 1)) - 1
    told = (r > 1) & (k > 1) & (r < n) & (k < n)
    return sums.select(*names, "distinct_values", F.when(told, F.sqrt(excess / size)).otherwise(0.0).alias("association"))


def house_feature_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each attribute, alone or with another, goes with the house among the training rows."""
    return association(astro_training_table(spark, data_dir, "association"), FEATURES, "House")


def served_attributes(requests: DataFrame) -> DataFrame:
    """Month, model version and cleaned attributes of each answered call with a valid payload."""
    parsed = requests.where(F.col("status_code") == 200).withColumn("_records", payload.parse_payload("payload", P.PAYLOAD_FIELDS, strict=False))
    rows = parsed.where(payload.holds_one_record("payload", "_records")).select(
        F.trunc(utc_day("sent_at"), "month").alias("month"), "model_version", F.inline("_records")
    )
    values = {c: text.strip_spaces(c) for c in P.PAYLOAD_FIELDS}
    values |= {c: text.null_markers(values[c], P.MARKERS) for c in P.SCORING_MARKER_COLUMNS}
    return dates.with_sign(rows.select("month", "model_version", *(v.alias(c) for c, v in values.items())), "Birth", "Astro")


def drift(served: DataFrame, trained: DataFrame, groups: list[str], features: list[str]) -> DataFrame:
    """Per group of ``served`` and feature: the number of rows, half the summed difference between the shares of its
    values and those in ``trained``, and the share of rows with a value that ``trained`` lacks.

    Both mixes sum to 1, so what served values have too much equals what all others have too little; values
    that weren't served need no row. NULL is a value, but never counts as unseen."""
    def counted(rows: DataFrame, keys: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features])
        return rows.select(*keys, F.explode(pairs).alias("of")).select(*keys, "of.*").groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("n"))

    known = counted(trained, []).select(F.col("feature").alias("_feature"), F.col("value").alias("_value"), F.col("n").alias("_n"))
    rows = trained.agg(F.count(F.lit(1)).alias("_rows"))
    found = counted(served, groups)
    calls = found.groupBy(*groups, "feature").agg(F.sum("n").alias("calls"))
    shares = found.join(calls, [*groups, "feature"]).join(
        known, (F.col("feature") == F.col("_feature")) & F.col("value").eqNullSafe(F.col("_value")), "left"
    ).join(F.broadcast(rows))
    too_much = F.col("n") / F.col("calls") - F.coalesce(F.col("_n") / F.col("_rows"), F.lit(0.0))
    unseen = F.when(F.col("_n").isNull() & F.col("value").isNotNull(), F.col("n")).otherwise(0)
    return shares.groupBy(*groups, "feature").agg(
        F.max("calls").alias("calls"), F.sum(F.greatest(too_much, F.lit(0.0))).alias("drift"), (F.sum(unseen) / F.max("calls")).alias("unseen_share")
    )


def serving_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and model version, how far each attribute sent for scoring is from the training rows."""
    trained = astro_training_table(spark, data_dir, "drift")
    return drift(served_attributes(read_score_requests(spark, data_dir)), trained, ["month", "model_version"], FEATURES)
