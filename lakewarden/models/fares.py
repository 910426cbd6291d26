"""Robust regression of expected fares, trained on historical trips that contain unlabelled errors.

A meter charges a base fare plus per-mile and per-minute rates, so one linear model is fitted per
tariff. Each tariff also has fallback models for trips with an invalid distance or duration.
"""

import sys
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.numbers import is_finite
from lakewarden.sources.files import literal_rows
from lakewarden.sources.scratch import materialize
from lakewarden.taxi.trips import duration_min

MODEL_SCHEMA = (
    "tariff int, has_miles boolean, has_minutes boolean, "
    "base double, per_mile double, per_minute double, least_fare double"
)

# Tariffs 1 to 6; any other rate code maps to tariff 0.
_TARIFFS = range(7)
_MIN_VALUE = 0.01
# Relative error above which a trip is downweighted, tightened on each iteration.
_TOLERANCES = (1.0, 0.4, 0.2, 0.1)
# A trip this many times the median length is downweighted to a quarter in the fit.
_OUTLIER_THRESHOLD = 50
# Shrinkage strength: with this many trips, a tariff's own fit and the pooled fit have equal weight.
_PRIOR_TRIPS = 3


def filter_usable_fares(validated_trips: DataFrame) -> DataFrame:
    """Return the validated trips with a finite fare, which can be used for training or scoring."""
    return validated_trips.filter(is_finite(F.col("fare_amount")))


def _feature_columns() -> dict[str, Column]:
    def null_if_invalid(value: Column) -> Column:
        return F.when((value > 0) & is_finite(value), value)

    rate_code = F.col("ratecodeid")
    return {
        "tariff": F.when(rate_code.isin(*_TARIFFS), rate_code).otherwise(0).cast("int"),
        "miles": null_if_invalid(F.col("trip_distance")),
        "minutes": null_if_invalid(duration_min()),
    }


def train_fare_model(trips: DataFrame) -> DataFrame:
    """Fit the coefficients by iteratively reweighted least squares and return them as 28 rows.

    Each iteration runs a single aggregation that produces a 4x4 moment matrix per tariff.
    """
    training_df = materialize(
        trips.withColumns(_feature_columns()).select(
            "tariff", "miles", "minutes", "fare_amount"
        )
    )
    min_fare, median_fare, median_miles, median_minutes = (
        max(value or 0, _MIN_VALUE)
        for value in training_df.agg(
            F.percentile_approx("fare_amount", 0.001),
            *(
                F.percentile_approx(name, 0.5)
                for name in ("fare_amount", "miles", "minutes")
            ),
        ).first()
    )

    # Initialize by splitting the median fare evenly across the three terms. With zero initial
    # slopes, trips with hugely inflated distances would fit well and hold the slopes near zero.
    initial_coeffs = median_fare / 3 / np.array([1, median_miles, median_minutes])
    coeffs = np.tile(initial_coeffs, (len(_TARIFFS), 1))
    relative_length = (
        F.col("miles") / median_miles + F.col("minutes") / median_minutes
    ) / 2
    training_df = training_df.dropna().withColumn(
        "remoteness", 1 + relative_length / _OUTLIER_THRESHOLD
    )
    for tolerance in _TOLERANCES:
        moments, counts = _weighted_moments(training_df, coeffs, min_fare, tolerance)
        coeffs = _fit_tariff_coefficients(moments, counts, (True, True), median_fare)

    column_names = [column.split()[0] for column in MODEL_SCHEMA.split(", ")]
    records = [
        dict(zip(column_names, (tariff, *feature_mask, *tariff_coeffs, min_fare)))
        for feature_mask in product((True, False), repeat=2)
        for tariff, tariff_coeffs in enumerate(
            _fit_tariff_coefficients(
                moments, counts, feature_mask, median_fare
            ).tolist()
        )
    ]
    return literal_rows(trips.sparkSession, records, MODEL_SCHEMA)


def _weighted_moments(
    training_df: DataFrame, coeffs: np.ndarray, min_fare: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each tariff's weighted Gram matrix of (1, miles, minutes, fare) and its trip count."""
    terms = [F.lit(1.0), F.col("miles"), F.col("minutes"), F.col("fare_amount")]
    coeff_cols = [F.get(F.lit(column.tolist()), "tariff") for column in coeffs.T]
    predicted = sum(coeff * term for coeff, term in zip(coeff_cols, terms))
    residual = F.col("fare_amount") - F.col("expected")
    allowed_error = F.col("expected") * tolerance
    index_pairs = list(combinations_with_replacement(range(len(terms)), 2))
    # Scale each term before multiplying so that no finite input can overflow a sum.
    scaled = [term / F.col("scale") for term in terms]
    tariff_sums = (
        training_df.withColumn("expected", _clamp_fare(predicted, F.lit(min_fare)))
        .withColumn("scale", F.hypot(allowed_error, residual) * F.col("remoteness"))
        .groupBy("tariff")
        .agg(F.count("*"), *(F.sum(scaled[i] * scaled[j]) for i, j in index_pairs))
    )
    moments = np.zeros((len(_TARIFFS), len(terms), len(terms)))
    counts = np.zeros(len(_TARIFFS))
    for tariff, count, *sums in tariff_sums.collect():
        counts[tariff] = count
        for (i, j), value in zip(index_pairs, sums):
            moments[tariff, i, j] = moments[tariff, j, i] = value
    return moments, counts


def _fit_tariff_coefficients(
    moments: np.ndarray,
    counts: np.ndarray,
    feature_mask: tuple[bool, bool],
    default_fare: float,
) -> np.ndarray:
    """Fit each tariff's coefficients, shrinking tariffs with few trips towards the pooled fit."""
    weight = (counts**2 / (counts**2 + _PRIOR_TRIPS**2))[:, None]
    tariff_coeffs = np.array(
        [_solve_least_squares(matrix, feature_mask, default_fare) for matrix in moments]
    )
    return (
        weight * tariff_coeffs
        + (1 - weight)
        * _solve_least_squares(moments.sum(axis=0), feature_mask, default_fare)
    ).round(6)


def _solve_least_squares(
    moments: np.ndarray, feature_mask: tuple[bool, bool], default_fare: float
) -> np.ndarray:
    """Solve for the base fare and both rates; ``feature_mask`` is ``(has_miles, has_minutes)``."""
    coeffs = np.array([default_fare, 0.0, 0.0])
    active = np.flatnonzero([True, *feature_mask])
    if moments[0, 0]:
        coeffs[active] = np.linalg.lstsq(
            moments[np.ix_(active, active)], moments[active, 3]
        )[0]
    return coeffs


def _clamp_fare(fare: Column, min_fare: Column) -> Column:
    return F.least(F.greatest(fare, min_fare), F.lit(sys.float_info.max))


def flag_suspect_fares(
    trips: DataFrame, model: DataFrame, factor: float = 3.0
) -> DataFrame:
    """Add ``expected_fare`` and set ``is_suspect`` for fares off by more than ``factor`` times."""
    features_df = trips.withColumns(_feature_columns()).withColumns(
        {"has_miles": F.isnotnull("miles"), "has_minutes": F.isnotnull("minutes")}
    )
    distance_charge = F.col("per_mile") * F.zeroifnull("miles")
    time_charge = F.col("per_minute") * F.zeroifnull("minutes")
    expected = _clamp_fare(
        F.col("base") + distance_charge + time_charge, F.col("least_fare")
    )
    fare = F.col("fare_amount")
    is_suspect = (fare > F.col("expected_fare") * factor) | (
        fare < F.col("expected_fare") / factor
    )
    return (
        features_df.join(F.broadcast(model), ["tariff", "has_miles", "has_minutes"])
        .select(*trips.columns, expected.alias("expected_fare"))
        .withColumn("is_suspect", is_suspect)
    )
