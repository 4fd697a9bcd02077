"""Gradient-boosted trees that predict no-show probability, with their fitted preprocessing."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial
from urllib.parse import quote

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.expressions import literal, with_columns
from turnout.models.encoding import Encoding, fit_encoding
from turnout.operators.slots import SLOT_KEY
from turnout.runtime import run_concurrently, materialize
from turnout.sources.folders import PartitionDirectory

WEIGHTS = "weights"
_ROWS_PER_TASK = 100_000
_MIN_TASKS, _MAX_TASKS = 2, 20_000
_MIN_POSITIVE_FLOAT = math.ulp(0)
# Inclusive (min, max) bounds for each hyperparameter.
_PARAM_BOUNDS = {
    "n_estimators": (1, math.inf),
    "max_depth": (0, 30),
    "learning_rate": (_MIN_POSITIVE_FLOAT, 1),
    "subsample": (_MIN_POSITIVE_FLOAT, 1),
    "colsample_bynode": (_MIN_POSITIVE_FLOAT, 1),
    "min_child_samples": (1, math.inf),
    "min_child_weight": (0, math.inf),
    "gamma": (0, math.inf),
    "max_bin": (2, math.inf),
    "scale_pos_weight": (_MIN_POSITIVE_FLOAT, math.inf),
}
# Common boosting hyperparameters that have no GBTClassifier equivalent.
_UNSUPPORTED_PARAMS = (
    "reg_alpha",
    "reg_lambda",
    "colsample_bytree",
    "colsample_bylevel",
    "max_delta_step",
    "max_leaves",
)


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters, named as in XGBoost and LightGBM.

    Attributes:
        n_estimators: Number of trees.
        max_depth: Maximum depth of each tree.
        learning_rate: Shrinkage applied to each tree after the first.
        subsample: Fraction of rows sampled for each tree.
        colsample_bynode: Fraction of features considered at each split.
        min_child_samples: Minimum number of rows in a leaf.
        min_child_weight: Minimum total sample weight in a leaf.
        gamma: Minimum gain (reduction in residual variance) required to split a node.
        max_bin: Maximum number of bins per feature.
        scale_pos_weight: Weight multiplier for the positive (no-show) class.
        random_state: Random seed for this model; overrides the job's seed.
    """

    n_estimators: int = 20
    max_depth: int = 4
    learning_rate: float = 0.2
    subsample: float = 1.0
    colsample_bynode: float = 1.0
    min_child_samples: int = 10
    min_child_weight: float = 0.0
    gamma: float = 0.0
    max_bin: int = 32
    scale_pos_weight: float = 1.0
    random_state: int | None = None

    def __post_init__(self) -> None:
        for name, (min_value, max_value) in _PARAM_BOUNDS.items():
            value = getattr(self, name)
            if not (isinstance(value, int | float) and min_value <= value <= max_value):
                raise ValueError(f"{name} cannot be {value!r}")

    @classmethod
    def is_parameter(cls, name: str) -> bool:
        """Return whether a settings column names a boosting hyperparameter, supported or not."""
        return name in _UNSUPPORTED_PARAMS or any(
            field.name == name for field in fields(cls)
        )

    @classmethod
    def from_mapping(cls, values: Mapping[str, object]) -> BoostingParams:
        """Build an instance from the non-null values. Setting an unsupported parameter raises an error."""
        return cls(
            **{name: value for name, value in values.items() if value is not None}
        )

    def classifier(self, seed: int, total_weight: float) -> GBTClassifier:
        """Build the GBTClassifier. Spark expects the minimum leaf weight as a fraction below 0.5."""
        min_weight_fraction = self.min_child_weight / total_weight
        classifier = GBTClassifier(
            featuresCol="_features",
            weightCol="_weight",
            maxIter=self.n_estimators,
            maxDepth=self.max_depth if min_weight_fraction < 0.5 else 0,
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=(
                "all" if self.colsample_bynode == 1 else str(self.colsample_bynode)
            ),
            minInstancesPerNode=self.min_child_samples,
            minWeightFractionPerNode=(
                min_weight_fraction if min_weight_fraction < 0.5 else 0.0
            ),
            minInfoGain=self.gamma,
            maxBins=self.max_bin,
            seed=seed if self.random_state is None else self.random_state,
        )
        return (
            classifier.setProbabilityCol("_probability")
            .setRawPredictionCol("")
            .setPredictionCol("")
        )


def _assemble_features(rows: DataFrame, encoding: Encoding) -> DataFrame:
    return encoding.mark_rare(rows).withColumn(
        "_features", array_to_vector(F.expr(encoding.array))
    )


@dataclass(frozen=True)
class RiskModel:
    """A fitted GBT classifier and its feature encoding."""

    encoding: Encoding
    trees: GBTClassificationModel

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` (no-show probability) and ``prediction`` (1 if the score exceeds 0.5)."""
        features_df = _assemble_features(rows, self.encoding)
        scored_df = self.trees.transform(features_df).withColumn(
            "_chances", vector_to_array("_probability")
        )
        passthrough_columns = [
            f"`{name}`" for name in rows.columns if name not in ("score", "prediction")
        ]
        return scored_df.selectExpr(
            *passthrough_columns,
            "_chances[1] AS score",
            "int(_chances[1] > 0.5) AS prediction",
        )

    def loss_by_tree(self, rows: DataFrame) -> list[float]:
        """Return the mean log loss on labelled rows after each boosting iteration."""
        features_df = _assemble_features(with_columns(rows, _weight="1"), self.encoding)
        # Spark's boosting loss is twice the log loss.
        return [loss / 2 for loss in self.trees.evaluateEachIteration(features_df)]

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        save_tasks = [
            partial(self.trees.save, f"{path}/trees"),
            partial(self.encoding.save, f"{path}/encoding"),
        ]
        run_concurrently(self.encoding.rare_levels.sparkSession, save_tasks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load a saved model."""
        return cls(
            Encoding.load(spark, f"{path}/encoding"),
            GBTClassificationModel.load(f"{path}/trees"),
        )


def fit_trees(
    rows: DataFrame,
    row_count: int,
    encoding: Encoding,
    boosting: BoostingParams,
    seed: int,
) -> RiskModel:
    """Fit the classifier on labelled rows, using the ``weights`` column as sample weights if present."""
    weight_expr = f"{WEIGHTS if WEIGHTS in rows.columns else 1} * IF(label = 1, {literal(boosting.scale_pos_weight)}, 1)"
    # The classifier samples by row position, so partition and sort deterministically for reproducible results.
    num_partitions = min(max(row_count // _ROWS_PER_TASK, _MIN_TASKS), _MAX_TASKS)
    sorted_df = (
        _assemble_features(rows, encoding)
        .repartition(num_partitions, *SLOT_KEY)
        .sortWithinPartitions(*SLOT_KEY)
    )
    train_df = materialize(
        sorted_df.selectExpr("_features", "label", f"{weight_expr} AS _weight")
    )
    total_weight = (
        train_df.selectExpr("sum(_weight)").first()[0]
        if boosting.min_child_weight
        else row_count
    )
    return RiskModel(encoding, boosting.classifier(seed, total_weight).fit(train_df))


def train_model(
    rows: DataFrame, inputs: Sequence[str], boosting: BoostingParams, seed: int
) -> RiskModel | None:
    """Fit the encoding and the classifier on labelled rows. Return None if the input is empty."""
    row_count = rows.count()
    return (
        fit_trees(rows, row_count, fit_encoding(rows, inputs), boosting, seed)
        if row_count
        else None
    )


def score_if_trained(model: RiskModel | None, rows: DataFrame) -> DataFrame:
    """Score the rows, or return an empty DataFrame with the score columns if ``model`` is None."""
    if model is None:
        return with_columns(rows.limit(0), score="double(NULL)", prediction="int(NULL)")
    return model.score(rows)


def balance_labels(rows: DataFrame) -> DataFrame:
    """Add balanced class ``weights`` so that no-shows (the minority class) and shows have equal total weight."""
    labelled_count, positive_count = rows.selectExpr(
        "count(label)", "count_if(label = 1)"
    ).first()
    class_count_expr = (
        f"IF(label = 1, {positive_count}L, {labelled_count - positive_count}L)"
    )
    return with_columns(
        rows, **{WEIGHTS: f"try_divide({labelled_count}, 2 * {class_count_expr})"}
    )


class ModelStore:
    """Versioned storage for fitted models, keyed by model name."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def save(self, name: str, model: RiskModel) -> None:
        """Publish the model as a new version under ``name``."""
        model_dir = self._folder(name)
        model_dir.publish(
            "version", max(model_dir.numbers("version"), default=0) + 1, model.save
        )

    def has(self, name: str) -> bool:
        """Return whether a model is stored under ``name``."""
        return bool(self._folder(name).values("version"))

    def load(self, name: str) -> RiskModel | None:
        """Load the latest version of the named model, or return None if it does not exist."""
        model_dir = self._folder(name)
        versions = model_dir.numbers("version")
        return (
            RiskModel.load(self._spark, model_dir.child("version", versions[-1]))
            if versions
            else None
        )

    def load_all(self, names: Sequence[str]) -> list[RiskModel | None]:
        """Load the named models concurrently."""
        return run_concurrently(
            self._spark, [partial(self.load, name) for name in names]
        )

    def _folder(self, name: str) -> PartitionDirectory:
        return PartitionDirectory(
            self._spark, f"{self._path}/model={quote(name, safe='')}"
        )
