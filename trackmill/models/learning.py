"""The hold-out split and estimators shared by the track prediction models.

The models are linear in the features and their pairwise products. Each fit has a unique optimum,
so the result is independent of partitioning, and regression needs only one pass.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    stddev_pop,
    when,
)

from trackmill.schema import AUDIO_FEATURES, UNIT_FEATURES
from trackmill.sources.scratch import checkpoint

# Feature columns shared by most models.
TRACK_FEATURES = (*AUDIO_FEATURES, "duration_minutes", "release_year")

# Values outside these ranges are data errors and are treated as missing.
PLAUSIBLE_RANGES = {
    **dict.fromkeys((*UNIT_FEATURES, "explicit"), (0, 1)),
    **dict.fromkeys(("popularity", "artist_popularity"), (0, 100)),
    "loudness": (-60, 10),
    "tempo": (20, 300),
    "duration_minutes": (0.05, 120),
    "release_year": (1900, 2100),
}

# Clip features at this many standard deviations, since interaction terms amplify outliers.
_MAX_Z_SCORE = 4.0
_CONSTANT_TOLERANCE = 1e-9
_REG_PARAM = 1e-3
# Regularisation makes the objective strongly convex, so a fit always converges within tolerance.
_MAX_ITERATIONS = 2**31 - 1


def is_held_out(identifier: Column) -> Column:
    """Return whether a row is held out for evaluation, i.e. its id ends in a digit."""
    return coalesce(identifier.rlike(r"[0-9]\z"), lit(False))


def null_if_out_of_range(name: str) -> Column:
    """Cast a feature to double, replacing values outside its `PLAUSIBLE_RANGES` with null."""
    value = col(name).cast("double")
    if name not in PLAUSIBLE_RANGES:
        return value
    return when(value.between(*PLAUSIBLE_RANGES[name]), value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` between `low` and `high`, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def regress(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Fit a linear regression on rows with a `label` and add a `prediction` to all rows.

    Predictions are clamped to the range of the labels, and are null if no row is labelled.
    """
    scaled, stats = _standardise(df, feature_cols)
    low, high = stats["low"], stats["high"]
    if low == high:
        prediction = lit(low).cast("double")
    else:
        estimator = LinearRegression(
            solver="normal", regParam=_REG_PARAM * stats["deviation"]
        )
        prediction = least(
            greatest(_fit(estimator, scaled, feature_cols), lit(low)), lit(high)
        )
    return scaled.select(*df.columns, prediction.alias("prediction"))


def classify(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Fit a logistic regression on rows with a 0/1 `label` and add a `probability` to all rows.

    The probability is null unless both classes are present.
    """
    scaled, stats = _standardise(df, feature_cols)
    if stats["low"] == stats["high"]:
        probability = lit(None).cast("double")
    else:
        estimator = LogisticRegression(
            regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, family="binomial"
        )
        probability = 1 / (1 + exp(-_fit(estimator, scaled, feature_cols)))
    return scaled.select(*df.columns, probability.alias("probability"))


def _standardise(
    df: DataFrame, feature_cols: Sequence[str]
) -> tuple[DataFrame, Mapping]:
    """Return `df` with a `z_<name>` z-score per feature, plus label and feature statistics.

    Statistics come from the labelled rows only. Missing values are imputed with the mean.
    """
    label = col("label").cast("double")
    agg_exprs = {
        "low": F.min(label),
        "high": F.max(label),
        "deviation": stddev_pop(label),
    }
    for name in feature_cols:
        train_value = when(label.isNotNull(), null_if_out_of_range(name))
        agg_exprs |= {
            f"{name}_mean": avg(train_value),
            f"{name}_scale": stddev_pop(train_value),
        }
    checkpointed = checkpoint(df)
    stats = (
        checkpointed.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .first()
        .asDict()
    )

    def standardise_feature(name: str) -> Column:
        mean = stats[f"{name}_mean"]
        stddev = stats[f"{name}_scale"]
        if stddev is None or stddev < _CONSTANT_TOLERANCE:
            return lit(0.0)
        z_score = coalesce((null_if_out_of_range(name) - mean) / stddev, lit(0.0))
        return clamp(z_score, -_MAX_Z_SCORE, _MAX_Z_SCORE)

    return (
        checkpointed.withColumns(
            {f"z_{name}": standardise_feature(name) for name in feature_cols}
        ),
        stats,
    )


def _fit(
    estimator: Estimator, scaled: DataFrame, feature_cols: Sequence[str]
) -> Column:
    """Fit a linear estimator and return a scoring expression that needs no model object."""
    linear_terms = [f"z_{name}" for name in feature_cols]
    terms = [
        *linear_terms,
        *map(" * ".join, combinations_with_replacement(linear_terms, 2)),
    ]
    features = array_to_vector(F.expr(f"array({', '.join(terms)})")).alias("features")
    model = estimator.fit(
        scaled.filter(col("label").isNotNull()).select("label", features)
    )
    weights = model.coefficients.toArray().tolist()
    weighted_sum_sql = " + ".join(
        f"{weight!r}D * {term}" for weight, term in zip(weights, terms)
    )
    return F.expr(weighted_sum_sql) + model.intercept
