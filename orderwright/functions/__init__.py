"""Column expressions implementing the cleaning rules."""

from orderwright.functions.domain import (
    ORDER_STATUSES,
    STORED_STATUSES,
    UNKNOWN_STATUS,
    coerce_to_domain,
    normalize_status,
)
from orderwright.functions.numeric import absolute, to_boolean, to_int, to_int_id, to_money
from orderwright.functions.temporal import (
    to_utc_date,
    to_utc_timestamp_mixed,
    utc_date,
    utc_month,
)
from orderwright.functions.text import (
    EMAIL_PATTERN,
    MISSING_TOKENS,
    clean_email,
    is_missing_token,
    missing_to_null,
    normalize_email,
    null_unless_matches,
)

__all__ = [
    "EMAIL_PATTERN",
    "MISSING_TOKENS",
    "ORDER_STATUSES",
    "STORED_STATUSES",
    "UNKNOWN_STATUS",
    "absolute",
    "clean_email",
    "coerce_to_domain",
    "is_missing_token",
    "missing_to_null",
    "normalize_email",
    "normalize_status",
    "null_unless_matches",
    "to_boolean",
    "to_int",
    "to_int_id",
    "to_money",
    "to_utc_date",
    "to_utc_timestamp_mixed",
    "utc_date",
    "utc_month",
]
