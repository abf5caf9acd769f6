"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Time helpers work on ``TIMESTAMP_NTZ`` values with pure
calendar arithmetic and never depend on the session time zone.
"""

from marketbars.functions.jsontext import one_json_value
from marketbars.functions.numeric import percent_text, round2, safe_ratio
from marketbars.functions.timecols import (
    bucket_start,
    epoch_seconds_local,
    localize_utc_text,
    transaction_id,
    transaction_id_unpadded,
)

__all__ = [
    "bucket_start",
    "epoch_seconds_local",
    "localize_utc_text",
    "one_json_value",
    "percent_text",
    "round2",
    "safe_ratio",
    "transaction_id",
    "transaction_id_unpadded",
]
