"""Expressions that derive keys from other identifier columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_key(
    item_id: Column | str = "item_id", store_id: Column | str = "store_id"
) -> Column:
    """Build the standard series key, ``<item_id>_<store_id>``."""
    return F.concat(item_id, F.lit("_"), store_id)


def store_prefix(store_id: Column | str = "store_id") -> Column:
    """Return the store ID up to its first underscore, which by convention is the state code."""
    return F.substring_index(store_id, "_", 1)
