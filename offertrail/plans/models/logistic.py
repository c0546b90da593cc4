"""Weighted logistic regression shared by the binary classification models.

Features have low cardinality, so examples with identical features are aggregated into weighted
rows before fitting. The optimizer then iterates over distinct combinations instead of log rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, log2, rint, signum, stack

from offertrail.operators.frames import union_all
from offertrail.storage import materialize

MAX_ITERATIONS = 30
REGULARIZATION = 1e-3

_MISSING_CATEGORY = "none"


def signed_log_bucket(value: Column) -> Column:
    """Bucket a count or amount on a signed log2 scale, in steps of 0.5."""
    return signum(value) * rint(2 * log2(F.abs(value) + 1)) / 2


def fit_and_save(
    examples: DataFrame, features: Mapping[str, Column], path: str
) -> None:
    """Fit a logistic regression pipeline and save it to ``path``, overwriting any existing model.

    Each example must have ``positives`` and ``negatives`` counts. String features are one-hot
    encoded. Categories not seen in training contribute nothing to the score.
    """
    label_counts = (
        _with_features(examples, features)
        .groupBy(*_feature_columns(features))
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    # Add one featureless pseudo-example per class so the fit is defined when a class is missing.
    prior_df = examples.sparkSession.range(1).selectExpr(
        "1 AS positives", "1 AS negatives"
    )
    label_weights = stack(lit(2), lit(1.0), "positives", lit(0.0), "negatives")
    weighted_df = union_all([label_counts, prior_df]).select(
        "*", label_weights.alias("label", "weight")
    )
    weighted_df = weighted_df.where("weight > 0").fillna(0).fillna(_MISSING_CATEGORY)

    categorical_cols = [
        name for name, data_type in label_counts.dtypes if data_type == "string"
    ]
    numeric_cols = [
        name for name in _feature_columns(features) if name not in categorical_cols
    ]
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=categorical_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"),
        LogisticRegression(
            weightCol="weight",
            regParam=REGULARIZATION,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        ),
    ]
    Pipeline(stages=stages).fit(materialize(weighted_df)).write().overwrite().save(path)


def with_scores(df: DataFrame, features: Mapping[str, Column], path: str) -> DataFrame:
    """Add ``score``, the positive-class probability predicted by the saved model."""
    scored_df = PipelineModel.load(path).transform(_with_features(df, features))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def _feature_columns(features: Mapping[str, Column]) -> list[str]:
    return [f"feature_{name}" for name in features]


def _with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    feature_cols = _feature_columns(features)
    df = df.withColumns(dict(zip(feature_cols, features.values())))
    # Prefix string values: the encoder rejects empty categories, and an offer name may be empty.
    string_cols = [
        name
        for name, data_type in df.select(feature_cols).dtypes
        if data_type == "string"
    ]
    return df.withColumns({name: concat(lit("="), name) for name in string_cols})
