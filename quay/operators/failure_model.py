"""Predict which landed objects are likely to fail a handler stage.

Training rows are distinct handler runs labelled failed (status other than
200), described only by what is known before a run: the stage, the object's
extension, key shape (depth, partition style, spaces, non-ASCII, length),
its size and its tenant. A Spark ML pipeline (string indexing, one-hot
encoding, logistic regression) is fitted on the runs of most objects and
scored on those of the others; the fitted model then scores every listed
object for the stages its routing action sends it to.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quay.functions import keys as K
from quay.operators.classify import classify_objects

CATEGORICAL = ["stage", "extension", "tenant", "partition_style"]
NUMERIC = ["depth", "log_size", "has_space", "non_ascii", "name_length", "dots"]
# Stage each routing action leads to, besides routing itself.
ACTION_STAGE = {"convert": "convert", "catalog": "catalog", "access": "access", "purge": "purge"}


def object_features(objects: DataFrame) -> DataFrame:
    """Key-shape, size and tenant features of (bucket, key, size) rows."""
    c = classify_objects(objects)
    dirs = F.col("partition_keys")
    style = (F.when(F.size(dirs) == 0, F.lit("none"))
             .when(F.exists(dirs, lambda k: k.startswith("partition_")), F.lit("bare"))
             .otherwise(F.lit("named")))
    return c.select(
        "bucket", "key", "action",
        F.coalesce(K.tenant_of("bucket"), F.lit("(none)")).alias("tenant"),
        F.coalesce(F.when(F.col("file_name").contains("."), F.nullif(F.col("extension"), F.lit(""))), F.lit("(none)")).alias("extension"),
        style.alias("partition_style"),
        F.size(K.segments("key")).cast("double").alias("depth"),
        F.log1p(F.coalesce(F.col("size"), F.lit(0)).cast("double")).alias("log_size"),
        F.col("key").contains(" ").cast("double").alias("has_space"),
        F.col("key").rlike(r"[^\x00-\x7F]").cast("double").alias("non_ascii"),
        F.length("file_name").cast("double").alias("name_length"),
        (F.size(F.split("file_name", r"\.", -1)) - 1).cast("double").alias("dots"))


def training_rows(handler_runs: DataFrame, objects: DataFrame) -> DataFrame:
    """Distinct handler runs labelled failed or not, with the features of their object."""
    runs = handler_runs.dropDuplicates(["run_id"]).select(
        "bucket", "key", "stage", (F.col("status") != 200).cast("double").alias("label"))
    sizes = objects.groupBy("bucket", "key").agg(F.max("size").alias("size"))
    feats = object_features(runs.select("bucket", "key").distinct().join(sizes, ["bucket", "key"], "left"))
    return runs.join(feats.drop("action"), ["bucket", "key"])


def pipeline() -> Pipeline:
    """Indexing, one-hot encoding, assembly and logistic regression."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_and_evaluate(rows: DataFrame, seed: int = 7, holdout: float = 0.2) -> tuple[PipelineModel, float]:
    """Fit on a share of the objects and return the model with its area under the ROC curve on the others.

    All attempts of one object fall on the same side.

    The training rows are persisted once: indexing, encoding, the solver's
    iterations and the evaluation all read them.
    """
    rows = rows.persist()
    held_out = F.pmod(F.xxhash64("bucket", "key", F.lit(seed)), F.lit(100)) < 100 * holdout
    train, test = rows.filter(~held_out), rows.filter(held_out)
    model = pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    rows.unpersist()
    return model, auc


def score_objects(model: PipelineModel, objects: DataFrame) -> DataFrame:
    """Failure probability of every listed file for routing and for the stage its action leads to."""
    sizes = objects.filter(~F.col("key").endswith("/")).groupBy("bucket", "key").agg(F.max("size").alias("size"))
    feats = object_features(sizes)
    stage_map = F.create_map(*[F.lit(x) for kv in ACTION_STAGE.items() for x in kv])
    stages = F.array_compact(F.array(F.lit("route"), F.element_at(stage_map, F.col("action"))))
    candidates = feats.withColumn("stage", F.explode(stages))
    scored = model.transform(candidates)
    return scored.select("bucket", "key", "stage",
                         vector_to_array("probability")[1].alias("failure_probability"),
                         (F.col("prediction") == 1.0).alias("likely_to_fail"))
