"""Random-forest training on the measurement feature mart, with a top-5 feature retrain.

Training runs on MLlib, distributed over the executors: the mart is assembled into a
vector column, split by the keyed train/test flag, and fitted twice - on all 48
features, then on the five the full model ranks highest.  Metrics and importances are
appended to log tables, never rewritten.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.features import fit_categories
from strata.operators.forest import COUNTS, count_right, store_and_read_trees
from strata.plans import measurements as meas
from strata.session import new_work_dir, read_table, shared_root

LABEL_COL = "species_label_encoded"
TREES = 100
DEPTH = 6
SEED = 42
# Memory for split statistics per iteration: more nodes are grown per pass over the data.
SPLIT_MEMORY_MB = 1024
TOP_K = 5


def training_frame(mart: DataFrame, features: list[str]) -> DataFrame:
    """Labelled rows with every feature present, plus the keyed test flag."""
    complete = mart.filter(F.col(LABEL_COL).isNotNull())
    for c in features:
        complete = complete.filter(F.col(c).isNotNull())
    return complete.withColumn("is_test", meas.test_flag())


def fit_forest(train: DataFrame, features: list[str]):
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    forest = RandomForestClassifier(
        labelCol=LABEL_COL, featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=SEED,
        maxMemoryInMB=SPLIT_MEMORY_MB, cacheNodeIds=True,
    )
    return assembler, forest.fit(assembler.transform(train))


def accuracy(model, assembler, rows: DataFrame) -> float:
    """Share of rows whose predicted class equals the label (NULL when there are no rows)."""
    scored = model.transform(assembler.transform(rows))
    return scored.agg(F.avg((F.col("prediction") == F.col(LABEL_COL).cast("double")).cast("double"))).first()[0]


def rank_importances(model, features: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) for every feature, largest first, ties in feature order."""
    values = model.featureImportances.toArray().tolist()
    return sorted(zip(features, [float(v) for v in values]), key=lambda fv: -fv[1])


def prepare(measurements: DataFrame) -> tuple[DataFrame, list[str]]:
    """The persisted training frame (mart rows with label and every feature) and the feature names."""
    mart = meas.build_mart(meas.stage(measurements), flags=False)
    features = meas.feature_columns([])
    return training_frame(mart, features).persist(StorageLevel.MEMORY_AND_DISK), features


def importance_frames(spark: SparkSession, ranked: list[tuple[str, float]]) -> tuple[DataFrame, DataFrame]:
    importances = spark.createDataFrame([(n, v) for n, v in ranked], "feature string, importance double")
    top5 = spark.createDataFrame(
        [(n, v, i + 1) for i, (n, v) in enumerate(ranked[:TOP_K])], "feature string, importance double, rank int"
    )
    return importances, top5


def full_model_importances(spark: SparkSession, measurements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Importances of the full model and its five most important features (no retrain, no logs)."""
    data, features = prepare(measurements)
    _, full = fit_forest(data.filter(~F.col("is_test")), features)
    data.unpersist()
    return importance_frames(spark, rank_importances(full, features))


def train_and_report(spark: SparkSession, measurements: DataFrame, now: datetime, log_root: str | None = None,
                     run_id: str | None = None):
    """Fit the full and top-5 models; append logs; return (metrics, importances, top5) DataFrames.

    A retry that passes the ``run_id`` of the run it repeats replaces that run's log rows.
    """
    run_id = run_id or uuid.uuid4().hex
    data, features = prepare(measurements)
    train, test = data.filter(~F.col("is_test")), data.filter(F.col("is_test"))

    assembler, full = fit_forest(train, features)
    ranked = rank_importances(full, features)
    top = [name for name, _ in ranked[:TOP_K]]
    top_assembler, small = fit_forest(train, top)
    metrics_rows = [
        ("full_model", accuracy(full, assembler, train), accuracy(full, assembler, test), len(features), now),
        ("top5_features_model", accuracy(small, top_assembler, train), accuracy(small, top_assembler, test), len(top), now),
    ]
    data.unpersist()

    metrics = spark.createDataFrame(
        metrics_rows, "model_type string, train_accuracy double, test_accuracy double, features_count int, run_timestamp timestamp"
    )
    importances, top5 = importance_frames(spark, ranked)
    logs = log_root or f"{shared_root(spark)}/strata/model_logs"
    append_run(metrics, f"{logs}/model_metrics", run_id)
    append_run(importances.withColumn("run_timestamp", F.lit(now).cast("timestamp")), f"{logs}/feature_importance", run_id)
    return metrics, importances, top5


def store_species_model(measurements: DataFrame, path: str) -> None:
    """Train the full forest on the training side and store it with its feature list and species names."""
    data, features = prepare(measurements)
    assembler, forest = fit_forest(data.filter(~F.col("is_test")), features)
    data.unpersist()
    names = IndexToString(inputCol="prediction", outputCol="predicted_species",
                          labels=fit_categories(meas.stage(measurements), meas.LABEL))
    PipelineModel([assembler, forest, names]).write().overwrite().save(path)


def score_species(measurements: DataFrame, model_path: str) -> DataFrame:
    """Species and confidence that the stored model gives each sample; NULL where a feature is missing."""
    model = PipelineModel.load(model_path)
    mart = meas.build_mart(meas.stage(measurements.dropDuplicates([meas.KEY])), measurements, flags=False).checkpoint()
    complete = F.lit(True)
    for name in meas.feature_columns([]):
        complete = complete & F.col(name).isNotNull()
    chance = F.array_max(vector_to_array("probability")).alias("confidence")
    scored = model.transform(mart.filter(complete)).select(meas.KEY, meas.LABEL, "predicted_species", chance)
    missing = mart.filter(~complete).select(
        meas.KEY, meas.LABEL, F.lit(None).cast("string").alias("predicted_species"), F.lit(None).cast("double").alias("confidence"))
    return scored.unionByName(missing)


def correlated_groups(rows: DataFrame, features: list[str], least: float = 0.95) -> list[list[str]]:
    """Groups of features whose values correlate by at least ``least``, either way, directly or through others."""
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
    alike = np.abs(Correlation.corr(vectors, "features").first()[0].toArray()) >= least  # False for constant features
    groups, left = [], set(range(len(features)))
    while left:
        group, reached = set(), {min(left)}
        while reached:
            group |= reached
            reached = {int(j) for i in reached for j in np.flatnonzero(alike[i])} - group
        groups.append([features[i] for i in sorted(group)])
        left -= group
    return groups


def group_importances(model, assembler, test: DataFrame, groups: list[list[str]], repetitions: int = 10,
                      shuffled_together: int = 10_000) -> DataFrame:
    """How much accuracy a tree or forest model loses on ``test`` when the values of a group of features are shuffled among the rows.

    In every repetition each row takes the group's values from the next row in a random order.  Large tables are dealt at
    random into parts of about ``shuffled_together`` rows, and rows change values within their part.
    """
    rows = assembler.transform(test).select(meas.KEY, F.col(LABEL_COL).cast("double").alias("label"), vector_to_array("features").alias("own"))
    parts = max(1, rows.count() // shuffled_together)
    repeated = rows.withColumn("repetition", F.explode(F.sequence(F.lit(1), F.lit(repetitions))))
    repeated = repeated.withColumn("part", F.pmod(F.xxhash64(meas.KEY, "repetition", F.lit("part")), F.lit(parts)))
    part = Window.partitionBy("repetition", "part").orderBy(F.xxhash64(meas.KEY, "repetition"), meas.KEY)
    other = F.coalesce(F.lead("own").over(part), F.first("own").over(part))
    names = assembler.getInputCols()
    places = [[names.index(name) for name in group] for group in groups]
    spark = rows.sparkSession
    trees = spark.sparkContext.broadcast(store_and_read_trees(spark, model, f"{new_work_dir(spark, 'group_importances')}/model"))
    mixed = repeated.select("label", "own", other.alias("other"))
    counts = mixed.mapInArrow(lambda batches: count_right(batches, trees.value, places), COUNTS)
    kept = counts.groupBy("number").agg((F.sum("right") / F.sum("rows")).alias("kept"))
    described = spark.createDataFrame(
        [(i, ",".join(sorted(g)), len(g)) for i, g in enumerate(groups)], "number int, features string, features_count int")
    return described.join(kept, "number", "left").select("features", "features_count", (F.lit(accuracy(model, assembler, test)) - F.col("kept")).alias("importance"))


def append_run(rows: DataFrame, log_path: str, run_id: str) -> None:
    """Add one run's rows to a log dataset, creating it if absent.

    Each run owns the partition ``run_id=<run_id>`` and only that partition is written
    (dynamic overwrite), so earlier runs' rows never change and a retried run replaces its
    own rows instead of adding them twice.
    """
    (rows.withColumn("run_id", F.lit(run_id)).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(log_path))


def forest_train_report(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Accuracies of the full and the top-5 feature forest, logged for this run."""
    clock = now or datetime.now(timezone.utc)
    return train_and_report(spark, read_table(spark, tables_dir, "measurements"), clock)[0]


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each of the 48 features in the full forest (seeded, so the same as the logged run)."""
    return full_model_importances(spark, read_table(spark, tables_dir, "measurements"))[0]


def forest_top5_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five features kept by the retrained model, ranked by full-model importance."""
    return full_model_importances(spark, read_table(spark, tables_dir, "measurements"))[1]


def forest_group_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each group of features that say nearly the same adds to the full forest's accuracy on the test side.

    Importances of single features share out what copies of a column say; groups do not.
    """
    measurements = read_table(spark, tables_dir, "measurements")
    data, features = prepare(measurements)
    assembler, full = fit_forest(data.filter(~F.col("is_test")), features)
    mart = meas.build_mart(meas.stage(measurements), flags=False).dropna(subset=features)
    report = group_importances(full, assembler, data.filter("is_test"), correlated_groups(mart, features)).checkpoint()
    data.unpersist()
    return report


def species_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the species of every sample, labelled or not, with a stored forest."""
    measurements = read_table(spark, tables_dir, "measurements")
    path = f"{new_work_dir(spark, 'species_model')}/forest"
    store_species_model(measurements, path)
    return score_species(measurements, path)
