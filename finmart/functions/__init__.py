"""Column expressions shared by the models. All are built-in Spark expressions."""

from finmart.functions.keys import NULL_KEY_TOKEN, UNKNOWN_KEY, coalesce_key, surrogate_key
from finmart.functions.numeric import cents_to_dollars, rate_or_null, safe_divide
from finmart.functions.text import clean_lower, clean_text, clean_upper, concat_name, strip_prefix

__all__ = [
    "NULL_KEY_TOKEN",
    "UNKNOWN_KEY",
    "cents_to_dollars",
    "clean_lower",
    "clean_text",
    "clean_upper",
    "coalesce_key",
    "concat_name",
    "rate_or_null",
    "safe_divide",
    "strip_prefix",
    "surrogate_key",
]
