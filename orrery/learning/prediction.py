"""Predict which runs raters will find interesting, and how long a run takes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    greatest,
    hypot,
    least,
    lit,
    log,
    log1p,
    nanvl,
    percentile_approx,
    pmod,
    signum,
    stddev_pop,
)

from orrery.functions.mechanics import angular_momentum
from orrery.functions.rules import violates_any_check, has_valid_score
from orrery.model import FINAL_BODIES, RATINGS, REVIEWED_RUNS, RUN, RUNS
from orrery.reports.review import MIN_INTERESTING_MEAN
from orrery.sources.folders import checkpointed
from orrery.sources.tables import Source, read_table, read_tables

# Every fifth run is held out of training but still scored, so that accuracy can be measured.
HOLD_OUT_EVERY = 5
INTEREST_PENALTY = 0.01
# Huber loss switches from quadratic to linear at 1.345 standard deviations, or two median residuals.
HUBER_RESIDUALS = 2
REWEIGHTINGS = 4

_LARGEST_EXPONENT = 700.0


def _is_holdout() -> Column:
    return (pmod(RUN, lit(HOLD_OUT_EVERY)) == 0).alias("held_out")


def _linear_model_expr(model, features: Sequence[Column]) -> Column:
    """Convert a fitted linear model to a column expression, clamped so ``exp`` cannot overflow."""
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    prediction = sum(terms, lit(float(model.intercept)))
    return greatest(least(prediction, lit(_LARGEST_EXPONENT)), lit(-_LARGEST_EXPONENT))


def final_state_features(runs: DataFrame, bodies: DataFrame) -> DataFrame:
    """Build features for each run from its size and the mass, spread and motion of its bodies.

    Features are logarithms or ratios. For runs without bodies, all body features are zero,
    including ``has_bodies``.
    """
    log_metrics = {
        "mass": log("massa_corpo"),
        "distance": log1p(hypot(col("pos_x") / 2, col("pos_y") / 2)),
        "speed": log1p(hypot(col("vel_x") / 2, col("vel_y") / 2)),
    }
    aggregations = {"mean": avg, "spread": stddev_pop, "top": F.max}
    body_features = (
        bodies.filter("massa_corpo > 0")
        .groupBy(RUN)
        .agg(
            lit(1.0).alias("has_bodies"),
            log(count("*")).alias("bodies"),
            F.abs(avg(nanvl(signum(angular_momentum()), lit(0.0)))).alias(
                "same_direction"
            ),
            *(
                agg_func(value).alias(f"{stat}_{name}")
                for name, value in log_metrics.items()
                for stat, agg_func in aggregations.items()
            ),
        )
    )
    size_cols = ("qtd_corpos_inicial", "qtd_corpos_finais", "num_interacoes")
    log_sizes = (log1p(greatest(name, lit(0))).alias(name) for name in size_cols)
    return (
        runs.select(RUN, *log_sizes)
        .join(body_features, RUN, "left")
        .fillna(0.0, body_features.columns[1:])
    )


def predict_interest(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability that each reviewed run is rated interesting, to rank the review queue.

    A logistic regression on final-state features only predicts whether a run's valid scores average
    3 or more. Falls back to the smoothed base rate unless the training set contains both classes.
    """
    runs, bodies, ratings = read_tables(
        spark, source, REVIEWED_RUNS, FINAL_BODIES, RATINGS
    )
    label = (avg("nota_interesse") >= MIN_INTERESTING_MEAN).alias("label")
    run_features = final_state_features(runs, bodies)
    features = [col(name) for name in run_features.columns[1:]]
    examples = checkpointed(
        run_features.join(
            ratings.filter(has_valid_score()).groupBy(RUN).agg(label), RUN, "left"
        )
    )
    train_df = examples.filter(~_is_holdout() & col("label").isNotNull()).select(
        array_to_vector(array(features)).alias("features"), col("label").cast("double")
    )
    num_rows, num_positive = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    score = lit((num_positive + 1) / (num_rows + 2))
    if 0 < num_positive < num_rows:
        # With so few features, Newton's method needs a fifth as many passes as a gradient solver.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=INTEREST_PENALTY
        )
        score = 1 / (1 + exp(-_linear_model_expr(regression.fit(train_df), features)))
    return examples.select(RUN, "label", _is_holdout(), score.alias("score"))


def predict_run_time(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each run's duration in seconds from its size, to plan capacity and detect slow runs.

    Run time is modeled as a power law of body and iteration counts. The fit uses all training runs
    and minimizes Huber loss by iteratively reweighted least squares, so that stalled runs do not
    inflate the estimates.
    """
    runs = read_table(spark, source, RUNS).filter(~violates_any_check(RUNS))
    features = [log("qtd_corpos_inicial"), log("num_interacoes")]
    train_df = runs.filter(~_is_holdout()).withColumns(
        {"features": array_to_vector(array(features)), "label": log("tempo_interacoes")}
    )
    # Light regularization keeps the fit well defined when there are few runs or all are the same size.
    regression = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight")

    def fit_predict(weight: Column) -> Column:
        return _linear_model_expr(
            regression.fit(train_df.withColumn("weight", weight)), features
        )

    log_prediction = lit(0.0)
    if not train_df.isEmpty():
        log_prediction = fit_predict(lit(1.0))
        for _ in range(REWEIGHTINGS):
            residual = F.abs(col("label") - log_prediction)
            median_residual = train_df.agg(percentile_approx(residual, 0.5)).first()[0]
            huber_delta = lit(max(HUBER_RESIDUALS * median_residual, 1e-6))
            log_prediction = fit_predict(huber_delta / greatest(residual, huber_delta))
    return runs.select(
        RUN,
        "tempo_interacoes",
        _is_holdout(),
        exp(log_prediction).alias("predicted_seconds"),
    )
