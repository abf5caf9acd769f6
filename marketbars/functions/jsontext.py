"""Checks on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_json_value(text: str) -> Column:
    """True if column ``text`` holds one JSON value and nothing after it, else false or null.

    Spark stops reading where an array ends, so text behind a stray ``]``
    goes unnoticed when the value is put between brackets.  It then also
    hides a further element, which is what the second test looks for.
    """
    alone = F.concat(F.lit("["), F.col(text), F.lit("]"))
    followed = F.concat(F.lit("["), F.col(text), F.lit(",0]"))
    return (F.json_array_length(alone) == 1) & (F.json_array_length(followed) == 2)
