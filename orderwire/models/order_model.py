"""A generalized linear model that predicts an order's outcome from features known when it is placed.

Supplier and store cardinality can be too high for one-hot encoding. Each is instead target-encoded as its smoothed
mean deviation from the global mean, which is stored in a lookup table and joined. Training uses out-of-fold
encodings, so that the model learns how reliable they are on unseen orders.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwire.functions.codes import quote
from orderwire.operators.keyed import aggregate, lookup, aggregate_as_scalar
from orderwire.sources.scratch import materialize

_FACTORS = ("partner_id", "store_id")
_FOLDS = 10
# Smoothing prior: each supplier or store starts with this many pseudo-orders at the global mean.
_PRIOR_ORDERS = 3
# The L2 penalty has the weight of this many orders, so regularization weakens as the training set grows.
_RIDGE_ORDERS = 10
_EFFECT_SCHEMA = "factor STRING, level STRING, fold INT, effect DOUBLE"

_LEAD_TIME_DAYS = "datediff(CAST(due_date AS DATE), CAST(order_date AS DATE))"
_FEATURES = [
    *(f"{factor}_effect" for factor in _FACTORS),
    *(f"weekday(CAST(order_date AS DATE)) = {day}" for day in range(1, 7)),
    *(f"hour(order_date) >= {hour}" for hour in (9, 12, 15, 18)),
    *(f"{_LEAD_TIME_DAYS} <= {days}" for days in (1, 2, 4)),
    "due_date IS NULL",
    "ln(1 + line_count)",
    "ln(1 + greatest(order_value, 0))",
]


def add_order_totals(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Add the line count and total value of each order."""
    totals = aggregate(
        order_lines,
        ["order_id"],
        "count(*) AS line_count",
        "CAST(sum(net_sum) AS DOUBLE) AS order_value",
    )
    return orders.join(totals, "order_id", "left").fillna({"line_count": 0})


def _compute_out_of_fold_effects(examples: DataFrame) -> DataFrame:
    """Compute each supplier's and store's effect with each fold held out in turn; fold ``_FOLDS`` uses all rows."""
    stack_args = ", ".join(f"{quote(factor)}, {factor}" for factor in _FACTORS)
    fold_totals = aggregate(
        examples.selectExpr(
            "fold AS own_fold",
            "target",
            f"stack({len(_FACTORS)}, {stack_args}) AS (factor, level)",
        ),
        ["factor", "level", "own_fold"],
        "count(*) AS orders",
        "sum(target) AS total",
    )
    out_of_fold = fold_totals.selectExpr(
        "*", f"explode(sequence(0, {_FOLDS})) AS fold"
    ).filter("fold != own_fold")
    return (
        aggregate(
            out_of_fold,
            ["factor", "level", "fold"],
            "sum(orders) AS orders",
            "sum(total) AS total",
        )
        .withColumn("mean", aggregate_as_scalar(examples, "avg(target)"))
        .selectExpr(
            "factor",
            "level",
            "fold",
            f"(total - orders * mean) / (orders + {_PRIOR_ORDERS}) AS effect",
        )
    )


def _with_features(orders: DataFrame, model_dir: str) -> DataFrame:
    effects = orders.sparkSession.read.schema(_EFFECT_SCHEMA).parquet(
        f"{model_dir}/effects"
    )
    for factor in _FACTORS:
        factor_effects = effects.filter(f"factor = {quote(factor)}")
        orders = lookup(
            orders,
            factor_effects.selectExpr(
                f"level AS {factor}", "fold", f"effect AS {factor}_effect"
            ),
            [factor, "fold"],
        )
    feature_exprs = ", ".join(
        f"coalesce(CAST({feature} AS DOUBLE), 0)" for feature in _FEATURES
    )
    return orders.withColumn(
        "features", array_to_vector(F.expr(f"array({feature_exprs})"))
    )


def train(examples: DataFrame, family: str, model_dir: str) -> None:
    """Fit a model to the integer ``target`` of orders with totals, and save it in the new directory ``model_dir``."""
    examples = examples.selectExpr(
        "*", f"CAST(pmod(xxhash64(order_id), {_FOLDS}) AS INT) AS fold"
    )
    _compute_out_of_fold_effects(examples).write.parquet(f"{model_dir}/effects")
    labelled = _with_features(examples, model_dir).selectExpr(
        "features", "CAST(target AS DOUBLE) AS label"
    )
    training_data = materialize(labelled)
    regression = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_ORDERS / training_data.count()
    )
    regression.fit(training_data).save(f"{model_dir}/regression")


def score(orders: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``prediction`` column to orders with totals, using the model saved in ``model_dir``.

    Predictions are rounded to six decimals to mask floating-point differences from summation order during training.
    """
    model = GeneralizedLinearRegressionModel.load(f"{model_dir}/regression")
    scored = model.transform(
        _with_features(orders.selectExpr("*", f"{_FOLDS} AS fold"), model_dir)
    )
    return scored.selectExpr(*orders.columns, "round(prediction, 6) AS prediction")
