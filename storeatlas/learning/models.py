"""Classifier training, persistence, inference and evaluation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeatlas.functions.sql import literal
from storeatlas.session import materialize
from storeatlas.sources.warehouse import Warehouse

# Random forests sample per partition, so partitioning must not depend on the cluster.
EXAMPLES_PER_TASK = 4000
MAX_TASKS = 2048


def _feature_values(features: Sequence[str]) -> str:
    values = (f"coalesce(nanvl(double({feature}), NULL), -1)" for feature in features)
    return f"array({', '.join(values)})"


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric or boolean expressions into a vector, filling missing values with -1."""
    return array_to_vector(F.expr(_feature_values(features))).alias("features")


def build_training_set(
    examples: DataFrame, features: Sequence[str], label: str, num_classes: int
) -> DataFrame:
    """Deduplicate examples into `features`, `label` and `weight`, partitioned deterministically.

    One placeholder example per class is added so that training also works on a table with
    no labels yet, or with labels from only one class.
    """
    feature_array = f"{_feature_values(features)} AS numbers"
    labeled = examples.selectExpr(feature_array, f"double({label}) AS label")
    missing_features = _feature_values(["NULL"] * len(features))
    placeholders = examples.sparkSession.range(0, num_classes, 1, 1).selectExpr(
        missing_features, "double(id)"
    )
    weighted = materialize(
        labeled.union(placeholders).groupBy("numbers", "label").count()
    )
    num_partitions = min(math.ceil(weighted.count() / EXAMPLES_PER_TASK), MAX_TASKS)
    return (
        weighted.repartition(num_partitions, "numbers", "label")
        .sortWithinPartitions("numbers", "label")
        .select(array_to_vector(F.col("numbers")), "label", "count")
        .toDF("features", "label", "weight")
    )


def _build_random_forest() -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=20,
        maxDepth=7,
        maxBins=64,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=1,
    )


@dataclass(frozen=True)
class Classifier:
    """A classifier over the SQL expressions in `features`, with zero-based class labels.

    Uses a random forest by default, or logistic regression when `smooth` is set. Random forest
    scores are too noisy to rank near-identical examples.
    """

    name: str
    features: Sequence[str]
    classes: int = 2
    smooth: bool = False

    def train(self, examples: DataFrame, label: str) -> Model:
        """Fit a model with the SQL expression `label` as the target."""
        estimator = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            if self.smooth
            else _build_random_forest()
        )
        train_df = build_training_set(examples, self.features, label, self.classes)
        return estimator.setWeightCol("weight").fit(train_df)

    def with_chances(self, df: DataFrame, model: Model) -> DataFrame:
        """Add `chances`, an array of predicted class probabilities."""
        scored = model.transform(df.select("*", feature_vector(self.features)))
        return scored.select(
            *df.columns, vector_to_array(F.col("probability")).alias("chances")
        )

    def save(self, warehouse: Warehouse, model: Model, **tables: DataFrame) -> None:
        """Save a new model version, along with any `tables` used to build its features."""
        with warehouse.new_model_folder(self.name) as folder:
            model.save(f"{folder}/model")
            for name, df in tables.items():
                df.write.parquet(f"{folder}/{name}")

    def load(self, warehouse: Warehouse) -> Model:
        """Load the latest fully saved model."""
        model_class = (
            LogisticRegressionModel if self.smooth else RandomForestClassificationModel
        )
        return model_class.load(f"{warehouse.model_folder(self.name)}/model")

    def load_table(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Load a table saved with the latest model."""
        return warehouse.spark.read.parquet(
            f"{warehouse.model_folder(self.name)}/{name}"
        )

    def record_quality(
        self, warehouse: Warehouse, metric: str, metric_df: DataFrame
    ) -> None:
        """Upsert one row with the metric `value` and `examples` count into `model_quality`."""
        key_exprs = (f"{literal(self.name)} AS model", f"{literal(metric)} AS metric")
        warehouse["model_quality"].upsert(
            metric_df.selectExpr(*key_exprs, "value", "examples")
        )


def compute_accuracy(df: DataFrame, is_correct: str) -> DataFrame:
    """Compute the fraction of rows that satisfy `is_correct`."""
    return df.selectExpr(f"avg(double({is_correct})) AS value", "count(*) AS examples")


def area_under_roc(df: DataFrame, probability: str, is_positive: str) -> DataFrame:
    """Compute ROC AUC on probabilities rounded to four decimal places."""
    bins = df.groupBy(F.expr(f"round({probability}, 4) AS step")).agg(
        F.expr(f"double(count_if({is_positive})) AS yes"),
        F.expr(f"double(count_if(NOT {is_positive})) AS no"),
    )
    concordance_expr = (
        "aggregate(sort_array(collect_list(struct(step, yes, no))), struct(0D AS won, 0D AS no),"
        " (below, s) -> struct(below.won + s.yes * (below.no + s.no / 2), below.no + s.no))"
    )
    return bins.selectExpr(
        f"try_divide({concordance_expr}.won, sum(yes) * sum(no)) AS value",
        "bigint(coalesce(sum(yes + no), 0)) AS examples",
    )
