"""House classifier: trained on the published training table, applied to the
held-out roster, and evaluated per house.

The regularisation strength is chosen on a validation split of the training rows.

The model is a Spark ML pipeline, so fitting and prediction are distributed:
categorical attributes and their pairs are indexed and one-hot encoded, list-like
text (affiliations, skills, wand words) becomes hashed terms, and a multinomial logistic regression predicts the house. The fitted pipeline is
saved with its feature and label names; predictions are published.
"""

from __future__ import annotations

import json
from itertools import combinations

from pyspark import StorageLevel

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillstack.functions import dates, text
from quillstack.plans import presets as P
from quillstack.plans.features import astro_training_table
from quillstack.plans.roster import clean_for_scoring_frame, read_roster
from quillstack.sources import catalog
from quillstack.sources.files import files_digest, table_path

LABEL = "House"
CATEGORICAL = ["Gender", "Patronus", "Species", "Bloodstatus", "Astro"]
# List-like text columns and the pattern their items are split at.
LISTS = {"Loyalty": P.LOYALTY_SEPARATOR, "Skills": ",", "Wand": r"[ ,\"]+"}
FEATURES = ["Gender", "Wand", "Patronus", "Species", "Bloodstatus", "Loyalty", "Skills", "Astro"]
NAMESPACE = "house_model"
# Regularisation strengths tried; the one with the lowest validation log-loss wins.
# Attributes that say little alone can tell the house together.
PAIRS = list(combinations(CATEGORICAL, 2))
REG_GRID = [0.01, 0.1]


def with_model_inputs(df: DataFrame) -> DataFrame:
    """Add the columns the pipeline reads: each pair of categorical attributes as
    one value, and the items of list-like text (none for NULL)."""
    pairs = {f"{a}_{b}": F.concat_ws("|", F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(""))) for a, b in PAIRS}
    return df.withColumns(pairs | {f"{c}_terms": F.coalesce(text.split_list(F.lower(F.col(c)), p), F.array().cast("array<string>")) for c, p in LISTS.items()})


def house_pipeline(rows: DataFrame) -> Pipeline:
    """Indexers, encoders, hashed terms and a multinomial logistic regression.

    The houses are those found in ``rows``, so a class number always gets the
    name it was trained with."""
    values = [*CATEGORICAL, *(f"{a}_{b}" for a, b in PAIRS)]
    indexer = StringIndexer(inputCols=values, outputCols=[f"{c}_idx" for c in values], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in values], outputCols=[f"{c}_vec" for c in values], handleInvalid="keep")
    bags = [HashingTF(inputCol=f"{c}_terms", outputCol=f"{c}_bag", binary=True, numFeatures=4096) for c in LISTS]
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in values] + [f"{c}_bag" for c in LISTS], outputCol="features")
    label = StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=20)
    back = IndexToString(inputCol="prediction", outputCol="predicted_house", labels=label.labels)
    return Pipeline(stages=[indexer, encoder, *bags, assembler, label, lr, back])


def fit_house_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fit the pipeline on the published training table's rows."""
    training = astro_training_table(spark, data_dir, namespace=NAMESPACE)
    rows = with_model_inputs(training.select(*FEATURES, LABEL)).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = house_pipeline(rows)
    lr = pipeline.getStages()[-2]
    search = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, REG_GRID).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss"),
        trainRatio=0.8,
        seed=7,
    )
    try:
        # Each fitting stage passes over the rows; they are prepared once.
        return search.fit(rows).bestModel
    finally:
        rows.unpersist()


def model_path(spark: SparkSession) -> str:
    return f"{catalog.storage_root(spark)}/{NAMESPACE}.db/_models/house_classifier"


def save_model(spark: SparkSession, model: PipelineModel, data_dir: str) -> str:
    """Save the fitted pipeline and its signature (feature and label names,
    classes, and a digest of the input it was trained on) under the warehouse."""
    path = model_path(spark)
    model.write().overwrite().save(path)
    signature = json.dumps({
        "features": FEATURES, "label": LABEL, "classes": sorted(P.HOUSES),
        "trained_on": files_digest(spark, table_path(data_dir, "roster")),
    })
    spark.createDataFrame([(signature,)], "signature string").coalesce(1).write.mode("overwrite").text(
        f"{path}_signature"
    )
    return path


def saved_model_for(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """The saved model if it was trained on the roster files now in ``data_dir``, with these features."""
    try:
        row = spark.read.text(f"{model_path(spark)}_signature").first()
    except AnalysisException:
        return None
    if row is None:
        return None
    signature = json.loads(row[0])
    if signature.get("trained_on") != files_digest(spark, table_path(data_dir, "roster")) or signature.get("features") != FEATURES:
        return None
    return PipelineModel.load(model_path(spark))


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned held-out rows with Astro derived from Birth, carrying the
    stored House (trimmed) as ``_label`` when it is one of the four houses.
    The label only serves evaluation; it is never a model input."""
    raw = read_roster(spark, data_dir, "roster_holdout")
    stored = text.strip_spaces("House")
    labelled = raw.withColumn("_label", F.when(stored.isin(P.HOUSES), stored))
    return dates.with_sign(clean_for_scoring_frame(labelled, carry=["_label"]), "Birth", "Astro")


def predict_holdout(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    """(Name, prediction, _label) for every held-out row."""
    scored = model.transform(with_model_inputs(holdout_rows(spark, data_dir)))
    return scored.select("Name", F.col("predicted_house").alias("prediction"), "_label")


def house_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training table, save the model, publish and return one
    prediction per held-out row."""
    model = fit_house_model(spark, data_dir)
    save_model(spark, model, data_dir)
    name = catalog.publish(
        predict_holdout(spark, data_dir, model).select("Name", "prediction"),
        NAMESPACE, "holdout_predictions", "house predictions for held-out characters",
    )
    return spark.table(name)


def evaluate_predictions(predictions: DataFrame, houses: list[str]) -> DataFrame:
    """Per house: support, predicted, correct, precision and recall over
    labelled rows. Every house gets a row, even with no support."""
    labelled = predictions.where(F.col("_label").isNotNull())
    as_label = labelled.select(
        F.col("_label").alias("house"), F.lit(1).alias("support"), F.lit(0).alias("predicted"),
        (F.col("_label") == F.col("prediction")).cast("int").alias("correct"),
    )
    as_prediction = labelled.select(
        F.col("prediction").alias("house"), F.lit(0).alias("support"), F.lit(1).alias("predicted"),
        F.lit(0).alias("correct"),
    )
    zeros = predictions.sparkSession.createDataFrame(
        [(h, 0, 0, 0) for h in houses], "house string, support int, predicted int, correct int"
    )
    totals = as_label.unionByName(as_prediction).unionByName(zeros).groupBy("house").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("support", "predicted", "correct")]
    ).where(F.col("house").isin(houses))
    return totals.select(
        "house", "support", "predicted", "correct",
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"),
    )


def house_classifier_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall per house of the held-out predictions, from the
    model ``house_classifier_train`` saved for this input (fitted afresh if
    there is none)."""
    model = saved_model_for(spark, data_dir) or fit_house_model(spark, data_dir)
    return evaluate_predictions(predict_holdout(spark, data_dir, model), P.HOUSES)
