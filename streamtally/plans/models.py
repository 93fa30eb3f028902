"""Learned models over the topics, trained and evaluated with Spark MLlib.

The attempt model is a logistic regression and the stall model
gradient-boosted trees, both fitted by distributed passes over all rows of
the training split. The split is a hash of the record
position, so it does not depend on how the data is partitioned: about one
record in five is held out. Each job returns the held-out rows with the
predicted probability; ``auc`` evaluates them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.text import match_key
from streamtally.operators.ordered import dense_sequence, with_halo
from streamtally.operators.stalls import rolling_range, series_buckets, stall_flag
from streamtally.plans.attempts import counted_json
from streamtally.plans.readings import BUCKET, THRESHOLD, WINDOW, kept
from streamtally.session import new_run_dir
from streamtally.sources.sinks import write_and_read


def held_out(*cols: str) -> Column:
    """True for about one record in five, from a hash of its position."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(5)) == 0


def auc(scored: DataFrame, label: str = "label") -> float:
    """Area under the ROC curve of ``p`` against ``label`` on the scored rows."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn(label, F.col(label).cast("double")))


def attempt_outcome_model(spark: SparkSession, tables_dir: str, num_features: int = 1 << 16) -> DataFrame:
    """Chance that a JSON attempt succeeds, from its label, its action and the pair of both.

    Success depends on the action being the one the label's rule asks for,
    so the hashed features include the (label, action) pair. Returns the
    held-out attempts with their predicted success probability.
    """
    a = counted_json(spark, tables_dir, "label", "success", F.col("action").alias("action_text"))
    a = a.withColumns({
        "action_key": match_key(F.col("action_text")),
        "pair": F.concat_ws("|", F.col("label"), match_key(F.col("action_text"))),
        "label_y": F.col("success").cast("double"),
        "test": held_out("topic", "partition", "offset"),
    })
    hasher = FeatureHasher(inputCols=["label", "action_key", "pair"], outputCol="features", numFeatures=num_features,
                           categoricalCols=["label", "action_key", "pair"])
    lr = LogisticRegression(featuresCol="features", labelCol="label_y", maxIter=30, regParam=0.01)
    model = Pipeline(stages=[hasher, lr]).fit(a.where(~F.col("test")))
    scored = model.transform(a.where(F.col("test")))
    return scored.select("partition", "offset", "label", "action_key", F.col("success"),
                         vector_to_array("probability")[1].alias("p"))


def stall_onset_features(readings: DataFrame, horizon: int = 10, bucket_size: int = BUCKET) -> DataFrame:
    """Per kept reading: features of its recent readings and whether an alert follows within ``horizon``.

    Features: temperature, range and count of the five-reading window, the
    change over the window and since the previous reading. The target looks
    forward, so it is computed over the reversed series order with the same
    bucketed halo as the backward windows.
    """
    r = rolling_range(readings, WINDOW, bucket_size=bucket_size, look_back=WINDOW)
    r = r.withColumns({
        "alert": stall_flag(WINDOW, THRESHOLD).cast("int"),
        "span": F.col("window_max") - F.col("window_min"),
    })
    rev = r.withColumns({"_np": -F.col("partition"), "_no": -F.col("offset")})
    rows, part = with_halo(rev, ["smoker"], ["_np", "_no"], [F.col("_np"), F.floor(F.col("_no") / F.lit(bucket_size))], horizon)
    ahead = Window.partitionBy(*part).orderBy("_np", "_no").rowsBetween(-horizon, -1)
    first_in = Window.partitionBy(*part).orderBy("_np", "_no")
    t = rows.withColumns({
        "alert_ahead": F.max("alert").over(ahead),
        "next_temp": F.lag("temperature", 1).over(first_in),
    }).where(~F.col("_halo"))
    return t.select(
        "smoker", "partition", "offset", "temperature", F.col("window_count").cast("double").alias("window_count"),
        F.coalesce(F.col("span"), F.lit(0.0)).alias("span"),
        F.coalesce(F.col("prev_max") - F.col("prev_min"), F.lit(0.0)).alias("prev_span"),
        F.coalesce(F.col("alert_ahead"), F.lit(0)).cast("double").alias("label_y"),
    )


# Readings of a series are held out or trained on in blocks of so many.
SPLIT_BLOCK = 100


def split_series(features: DataFrame, reach: int, bucket_size: int = BUCKET) -> DataFrame:
    """Add ``test``, the same for a whole block of a series; training rows within ``reach`` of a block's ends are left out.

    So no training row shares a reading of its window or its outcome with a held-out row.
    """
    placed = dense_sequence(features, ["smoker"], ["partition", "offset"], series_buckets(bucket_size), "_n")
    placed = placed.withColumn("_block", F.floor(F.col("_n") / SPLIT_BLOCK)).withColumn("test", held_out("smoker", "_block"))
    inside = (F.col("_n") % SPLIT_BLOCK).between(reach, SPLIT_BLOCK - reach - 1)
    return placed.where(F.col("test") | inside).drop("_n", "_block")


def stall_onset_model(spark: SparkSession, tables_dir: str, horizon: int = 10, out_dir: str | None = None) -> DataFrame:
    """Predict from a smoker's recent readings whether a stall alert follows within ``horizon`` readings.

    Gradient-boosted trees over the window features (a plateau is a small,
    non-linear range signal); trees are grown from distributed histograms.
    The features are stored first, as training reads them several times.

    Returns the held-out readings with the predicted probability and the true outcome.
    """
    f = split_series(stall_onset_features(kept(spark, tables_dir), horizon), horizon + WINDOW)
    f = f.withColumns({"log_span": F.log1p(F.col("span") * 10), "log_prev_span": F.log1p(F.col("prev_span") * 10)})
    f = write_and_read(spark, f, (out_dir or new_run_dir(spark, "stall_onset_model")) + "/features")
    feats = ["temperature", "window_count", "log_span", "log_prev_span"]
    assembler = VectorAssembler(inputCols=feats, outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="label_y", maxIter=30, maxDepth=4, seed=7)
    model = Pipeline(stages=[assembler, gbt]).fit(f.where(~F.col("test")))
    scored = model.transform(f.where(F.col("test")))
    return scored.select("smoker", "partition", "offset", F.col("label_y").cast("boolean").alias("stall_follows"),
                         vector_to_array("probability")[1].alias("p"))
