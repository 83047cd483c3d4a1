"""Line amounts of the sales fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """quantity × unit price, unrounded; a NULL factor gives NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q * p
