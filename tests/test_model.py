"""The house classifier trains on the published training table and gives
every held-out row one of the four houses."""

from __future__ import annotations

from pyspark.sql import functions as F

from quillstack.plans import model
from quillstack.plans import presets as P


def test_classifier_predicts_a_house_for_every_row(spark, sf001):
    out = model.house_classifier_train(spark, sf001)
    held_out = model.holdout_rows(spark, sf001).count()
    assert out.count() == held_out
    assert out.where(~F.col("prediction").isin(P.HOUSES) | F.col("prediction").isNull()).count() == 0


def test_evaluation_has_every_house(spark, sf001):
    rows = {r["house"]: r for r in model.house_classifier_evaluate(spark, sf001).collect()}
    assert set(rows) == set(P.HOUSES)
    for r in rows.values():
        assert r["correct"] <= min(r["support"], r["predicted"])


def test_held_out_accuracy_exceeds_the_majority_share(spark, sf01):
    model_fit = model.fit_house_model(spark, sf01)
    rows = model.predict_holdout(spark, sf01, model_fit).where(F.col("_label").isNotNull())
    total = rows.count()
    correct = rows.where(F.col("_label") == F.col("prediction")).count()
    majority = rows.groupBy("_label").count().orderBy(F.desc("count")).first()["count"]
    assert correct > majority


def test_saved_model_is_reused_only_for_its_own_input(spark, sf001, odd):
    model.house_classifier_train(spark, sf001)
    assert model.saved_model_for(spark, sf001) is not None
    assert model.saved_model_for(spark, odd) is None


def test_predictions_name_only_houses_in_the_training_rows(spark, sf001):
    rows = model.with_model_inputs(model.astro_training_table(spark, sf001, namespace="t_absent").where(F.col("House") != "Ashcombe"))
    fitted = model.house_pipeline(rows).fit(rows)
    named = {r[0] for r in fitted.transform(rows).select("predicted_house").distinct().collect()}
    assert named and named <= set(P.HOUSES) - {"Ashcombe"}
