"""Column expressions used by the cleaning, validation and publishing steps."""

from lakeledger.functions.masking import mask_email, mask_phone, reveal_for
from lakeledger.functions.parse import (
    strict_date,
    to_double,
    utc_hour,
    utc_instant,
    utc_timestamp,
)
from lakeledger.functions.text import STYLES, apply_style, split_header

__all__ = [
    "STYLES",
    "apply_style",
    "mask_email",
    "mask_phone",
    "reveal_for",
    "split_header",
    "strict_date",
    "to_double",
    "utc_hour",
    "utc_instant",
    "utc_timestamp",
]
