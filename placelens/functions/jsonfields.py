"""Reading numbers out of JSON text held in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_number(text: Column, key: str) -> Column:
    """Top-level ``key`` of a JSON object as a double.

    A JSON number (exponent form included) or a string holding a number
    gives that number.  A missing key, JSON null, a non-numeric string,
    NaN or infinity, or text that is not a valid JSON object gives null.
    """
    # Within brackets, anything before or after the object is an error or a second element.
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(whole, "$[1]", "variant").isNull()
    is_object = whole.isNotNull() & alone & F.json_object_keys(text).isNotNull()
    written = F.get_json_object(text, f"$.{key}")
    value = F.when(written.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"), written.try_cast("double"))
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(is_object & finite, value)
