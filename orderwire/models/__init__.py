"""Prediction and clustering models."""

from orderwire.models.predictions import (
    predict_despatch_lead_time,
    predict_order_change,
)
from orderwire.models.segments import segment_suppliers

__all__ = [
    "predict_despatch_lead_time",
    "predict_order_change",
    "segment_suppliers",
]
