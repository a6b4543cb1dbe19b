"""Exact OLS regression and PCA, solved from the correlation matrix of the deduplicated tracks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from trackmill.functions.ranges import in_valid_range
from trackmill.models.learning import TRACK_FEATURES
from trackmill.operators.moments import complete_moments
from trackmill.operators.rows import create_small_table
from trackmill.schema import AUDIO_FEATURES
from trackmill.sources.scratch import checkpoint

# An eigenvalue below this threshold means the features are collinear up to rounding error.
_SINGULARITY_TOLERANCE = 1e-11


def popularity_coefficients(tracks: DataFrame) -> DataFrame:
    """Estimate the change in popularity per standard deviation of each feature, using OLS.

    Tracks with a missing feature or a popularity outside 0 to 100 are excluded. All coefficients
    are null if the solution is not unique.
    """
    complete_tracks = tracks.filter(in_valid_range("popularity")).dropna(
        subset=TRACK_FEATURES
    )
    moments = complete_moments(complete_tracks, [*TRACK_FEATURES, "popularity"])
    feature_corr = moments.correlations[:-1, :-1]
    label_corr = moments.correlations[:-1, -1]

    terms = [*TRACK_FEATURES, "intercept"]
    if np.linalg.eigvalsh(feature_corr)[0] > _SINGULARITY_TOLERANCE:
        slopes = np.linalg.solve(feature_corr, label_corr) * moments.deviations[-1]
        coefficients = [*slopes.tolist(), float(moments.means[-1])]
    else:
        coefficients = [None] * len(terms)
    return create_small_table(
        tracks.sparkSession,
        [
            (term, coefficient, moments.rows)
            for term, coefficient in zip(terms, coefficients)
        ],
        "term string, coefficient double, training_rows bigint",
    )


@dataclass(frozen=True)
class PcaResult:
    """Each track's component scores, and each component's `variance_share` and feature weights."""

    positions: DataFrame
    axes: DataFrame


def principal_components(tracks: DataFrame, num_components: int = 2) -> PcaResult:
    """Project the standardised audio features onto the top `num_components` principal components.

    Each component's sign is chosen so that its largest-magnitude weight is positive, which
    prevents sign flips between runs.
    """
    complete_tracks = checkpoint(tracks.select("id", *AUDIO_FEATURES).dropna())
    moments = complete_moments(complete_tracks, AUDIO_FEATURES)
    variances, eigenvectors = np.linalg.eigh(moments.correlations)
    features = moments.standardised()

    components: list[Column] = []
    axes = []
    for rank in range(1, num_components + 1):
        eigenvector = eigenvectors[:, -rank]
        weights = (
            eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        ).tolist()
        projection = sum(feature * weight for feature, weight in zip(features, weights))
        components.append(projection.alias(f"component_{rank}"))
        variance_ratio = (
            float(variances[-rank] / variances.sum()) if variances.any() else None
        )
        axes.append((rank, variance_ratio, *weights))

    weight_fields = ", ".join(f"{name} double" for name in AUDIO_FEATURES)
    schema = f"component int, variance_share double, {weight_fields}"
    return PcaResult(
        complete_tracks.select("id", *components),
        create_small_table(tracks.sparkSession, axes, schema),
    )
