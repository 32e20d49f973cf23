"""Importances of groups of correlated features."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from strata.operators.forest import count_right, store_and_read_trees
from strata.plans import training


def test_copies_of_a_feature_do_not_change_its_groups_importance(spark):
    noise = F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000
    rows = spark.range(2000).select(
        F.col("id").alias("sample_id"), noise.alias("a"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)) / 1000).alias("b"), F.lit(3.0).alias("c"),
        (5 - 2 * noise).alias("d"), (noise > 0.5).cast("int").alias(training.LABEL_COL)).checkpoint()
    found = []
    for features in (["a", "b", "c"], ["d", "c", "b", "a"]):
        groups = training.correlated_groups(rows, features)
        assembler = VectorAssembler(inputCols=features, outputCol="features")
        model = DecisionTreeClassifier(labelCol=training.LABEL_COL, maxDepth=3).fit(assembler.transform(rows))
        report = training.group_importances(model, assembler, rows, groups, shuffled_together=700).collect()
        found.append({r.features: (r.features_count, r.importance) for r in report})
    assert set(found[0]) == {"a", "b", "c"} and set(found[1]) == {"a,d", "b", "c"}
    assert found[0]["c"] == found[1]["c"] == (1, 0.0)
    assert abs(found[0]["a"][1] - 0.5) < 0.03 and abs(found[1]["a,d"][1] - 0.5) < 0.03 and found[1]["a,d"][0] == 2


def test_every_feature_of_the_forest_is_in_one_group(spark, sf001):
    rows = training.forest_group_importance(spark, sf001).collect()
    names = [name for r in rows for name in r.features.split(",")]
    assert sorted(names) == sorted(training.meas.feature_columns([]))
    assert all(r.features_count == len(r.features.split(",")) and -1 <= r.importance <= 1 for r in rows)
    assert max(r.importance for r in rows) > 0.05


@pytest.mark.parametrize(("classifier", "settings"), [(DecisionTreeClassifier, {"maxDepth": 7}), (RandomForestClassifier, {"numTrees": 15, "seed": 1})])
def test_exchanged_features_are_scored_as_by_the_model(spark, tmp_path, classifier, settings):
    own, other = np.random.default_rng(5).random((2, 900, 4)).round(2)
    label = np.floor(3 * (own[:, 0] * own[:, 1] + own[:, 2]) / 2)
    features = ["a", "b", "c", "d"]
    assembler = VectorAssembler(inputCols=features, outputCol="features")

    def frame(values):
        return assembler.transform(spark.createDataFrame(np.column_stack([values, label]).tolist(), ", ".join(f"{n} double" for n in [*features, "label"])))

    model = classifier(**settings).fit(frame(own))
    trees = store_and_read_trees(spark, model, f"{tmp_path}/model")
    batch = pa.RecordBatch.from_pydict({"label": label, "own": own.tolist(), "other": other.tolist()})
    groups = [[0], [1, 2], [3], []]
    counts = pa.Table.from_batches(count_right([batch[:500], batch[:0], batch[500:]], trees, groups)).to_pylist()
    for group, count in zip(groups, counts, strict=True):
        mixed = own.copy()
        mixed[:, group] = other[:, group]
        assert count["rows"] == 900 and count["right"] == model.transform(frame(mixed)).where("prediction = label").count()
    assert counts[0]["right"] < counts[3]["right"]
