"""Predict which changes the destination will reject, before they exhaust their retries.

Each change has a few categorical features, such as ``match:none`` or ``deals.total:string``. Logistic
regression assigns each feature a weight, so the saved model can be read as a list of failure causes.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    exp,
    explode,
    expr,
    lit,
    map_values,
    transform_values,
    zeroifnull,
)

from ferryline.functions.addresses import ADDRESS_COLUMNS
from ferryline.functions.json_values import map_literal, json_type
from ferryline.operators.joins import skew_aware_join
from ferryline.operators.mapping import apply_mappings
from ferryline.operators.records import aggregate_locks_by_address
from ferryline.settings import FAILED, SUCCESS
from ferryline.sources.configuration import PropertyMappings
from ferryline.storage.folders import Folder, materialize

_MODEL_FILE = "model.json"

# Floating-point sums across partitions vary slightly between runs. Rounding keeps the weights reproducible.
_WEIGHT_DIGITS = 4


def extract_change_features(
    changes_df: DataFrame, mappings: PropertyMappings, records_df: DataFrame
) -> DataFrame:
    """Return each change's features (``traits``) and ``label``: 1 if it failed, 0 if it succeeded, else null.

    Features use only what is known before a change is sent. They cover only mapped properties, so
    their cardinality is bounded by the mappings.
    """

    def build_type_feature(name: Column, value: Column) -> Column:
        return concat("object_type", lit("."), name, lit(":"), json_type(value))

    type_features = map_values(transform_values("mapped", build_type_feature))
    size_expr = """CASE
        WHEN mapped IS NULL THEN 'size:unreadable'
        WHEN size(mapped) = 0 THEN 'size:empty'
        ELSE concat('size:1e', floor(log10(length(properties))))
    END"""
    match_expr = """CASE
        WHEN target_key IS NULL THEN 'match:no address'
        WHEN matches IS NULL THEN 'match:none'
        WHEN locked_until > last_changed_at THEN 'match:locked'
        WHEN matches > 1 THEN 'match:several'
        ELSE 'match:one'
    END"""
    base_features = expr(
        f"array({size_expr}, IF(id_property = '', 'address:id', 'address:other'))"
    )
    features_df = apply_mappings(changes_df, mappings).withColumn(
        "traits", concat(base_features, coalesce(type_features, array()))
    )
    return skew_aware_join(
        features_df, aggregate_locks_by_address(records_df), ADDRESS_COLUMNS
    ).selectExpr(
        "row_id",
        "last_changed_at",
        f"sort_array(array_append(traits, {match_expr})) AS traits",
        f"CASE sync_status WHEN '{FAILED}' THEN 1 WHEN '{SUCCESS}' THEN 0 END AS label",
    )


@dataclass(frozen=True)
class RiskModel:
    """Models the log odds of failure as an intercept plus the weights of a change's features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def train(cls, features_df: DataFrame, regularization: float = 0.01) -> RiskModel:
        """Fit the model on labelled changes. If either class is missing, use the smoothed failure rate.

        Changes with identical features and label are pre-aggregated into weighted examples, so training
        iterates over the distinct examples rather than the whole queue.
        """
        examples_df = materialize(
            features_df.filter("label IS NOT NULL").groupBy("traits", "label").count()
        )
        label_counts = {
            0: 0,
            1: 0,
            **dict(examples_df.groupBy("label").sum("count").collect()),
        }
        if not all(label_counts.values()):
            return cls(math.log((label_counts[1] + 1) / (label_counts[0] + 1)), {})

        feature_names = sorted(
            row[0] for row in examples_df.select(explode("traits")).distinct().collect()
        )
        vectors_df = CountVectorizerModel.from_vocabulary(
            feature_names, "traits", "features"
        ).transform(examples_df)
        model = LogisticRegression(
            weightCol="count", regParam=regularization, tol=1e-4
        ).fit(vectors_df)
        weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
        return cls(
            round(model.intercept, _WEIGHT_DIGITS), dict(zip(feature_names, weights))
        )

    @staticmethod
    def is_stored(folder: Folder) -> bool:
        return folder.has(_MODEL_FILE)

    @classmethod
    def load(cls, folder: Folder) -> RiskModel:
        params = folder.read_json(_MODEL_FILE)
        if params is None:
            raise FileNotFoundError(f"{folder.path} holds no model")
        return cls(**params)

    def save(self, folder: Folder) -> None:
        if not folder.create_json(_MODEL_FILE, asdict(self)):
            raise FileExistsError(f"{folder.path} already holds a model")

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add the predicted probability as ``failure_risk``. Features unseen in training have zero weight."""
        weights = map_literal(self.weights, "double")
        log_odds = aggregate(
            "traits",
            lit(self.intercept),
            lambda acc, feature: acc + zeroifnull(weights[feature]),
        )
        return features_df.withColumn("failure_risk", 1 / (1 + exp(-log_odds)))


def evaluate_predictions(scored_df: DataFrame) -> dict[str, float | None]:
    """Compute evaluation metrics on labelled changes. ``auc`` is None unless both classes are present."""
    labelled_df = scored_df.filter("label IS NOT NULL")
    metrics = labelled_df.selectExpr(
        "count(*) AS labelled",
        "count_if(label = 1) AS failed",
        "avg(pow(failure_risk - label, 2)) AS brier_score",
    ).first()
    if not 0 < metrics.failed < metrics.labelled:
        return {**metrics.asDict(), "auc": None}
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="failure_risk", weightCol="count", numBins=0
    )
    auc = evaluator.evaluate(labelled_df.groupBy("failure_risk", "label").count())
    return {**metrics.asDict(), "auc": auc}
