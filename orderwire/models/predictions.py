"""Predictions for new orders, from models trained on the orders before a cutoff date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderwire.models import order_model
from orderwire.operators.history import with_document_history
from orderwire.sources.scratch import materialize
from orderwire.sources.warehouse import Warehouse

TRAIN_BEFORE = date(2024, 4, 1)


def _predict(
    warehouse: Warehouse,
    model_name: str,
    target_expr: str,
    family: str,
    fallback: float,
    train_before: date,
    retrain: bool,
) -> DataFrame:
    """Return (order_id, target, prediction) from ``train_before`` on, predicting ``fallback`` if there is no model.

    The model is saved in the output directory, and its path is recorded in the commit mark ``model_name``. An
    existing model is reused unless ``retrain`` is set. Training is skipped if there is no training data.
    """
    orders = with_document_history(
        *map(warehouse.read, ["purchase_orders", "bodies", "registry"])
    )
    labelled = orders.selectExpr(
        "order_id",
        "partner_id",
        "store_id",
        "order_date",
        "due_date",
        f"{target_expr} AS target",
    )
    is_before_cutoff = f"order_date < TIMESTAMP_NTZ '{train_before.isoformat()}'"
    orders_with_totals = materialize(
        order_model.add_order_totals(labelled, warehouse.read("order_lines"))
    )
    examples = orders_with_totals.filter(f"{is_before_cutoff} AND target IS NOT NULL")
    if (retrain or model_name not in warehouse.marks) and not examples.isEmpty():
        with warehouse.transaction(f"train {model_name}") as transaction:
            transaction.marks[model_name] = transaction.new_folder(model_name)
            order_model.train(
                examples, family, warehouse.path(transaction.marks[model_name])
            )

    new_orders = orders_with_totals.filter(f"NOT {is_before_cutoff}")
    if model_name not in warehouse.marks:
        return new_orders.selectExpr("*", f"{fallback!r}D AS prediction")
    return order_model.score(new_orders, warehouse.path(warehouse.marks[model_name]))


def predict_order_change(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: date = TRAIN_BEFORE,
    retrain: bool = True,
) -> DataFrame:
    """Return the probability of a change or rejection, and the true label, for each order from ``train_before`` on."""
    label_expr = "IF(responses > 0, CAST(was_changed OR was_rejected AS INT), NULL)"
    warehouse = Warehouse(spark, input_dir, output_dir)
    scored = _predict(
        warehouse,
        "order_change_model",
        label_expr,
        "binomial",
        0.5,
        train_before,
        retrain,
    )
    return scored.selectExpr("order_id", "target AS label", "prediction AS probability")


def predict_despatch_lead_time(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: date = TRAIN_BEFORE,
    retrain: bool = True,
) -> DataFrame:
    """Return the predicted and actual days to despatch for each order from ``train_before`` on."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    scored = _predict(
        warehouse,
        "lead_time_model",
        "lead_days",
        "gaussian",
        0.0,
        train_before,
        retrain,
    )
    return scored.selectExpr(
        "order_id", "target AS lead_days", "greatest(prediction, 0) AS predicted_days"
    )
