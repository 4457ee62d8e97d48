"""Scalar Column builders shared by the operators: JSON decoding, time guards and text formats."""

from lakewatch.functions.json import is_json_object
from lakewatch.functions.time import (
    date_text,
    epoch_ms_to_timestamp,
    iso_utc_micros,
    lag_ms,
)

__all__ = [
    "is_json_object",
    "epoch_ms_to_timestamp",
    "iso_utc_micros",
    "date_text",
    "lag_ms",
]
