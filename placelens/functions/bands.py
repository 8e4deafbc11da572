"""Location-confidence bands used to slice ad traffic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def confidence_band(confidence: Column) -> Column:
    """``'95+'`` above 94, ``'94'``, ``'93'``, ``'92-'`` below 93; null stays null."""
    return (F.when(confidence > 94, "95+")
            .when(confidence == 94, "94")
            .when(confidence == 93, "93")
            .when(confidence < 93, "92-"))
