"""Column-expression helpers shared by the operators."""

from tessera.functions.text import (
    bind_columns,
    field,
    field_count,
    java_double_text,
    plain_double_text,
    space_tokens,
    split_fields,
    strict_double,
    strict_float,
    strict_int,
    trim_control,
)
from tessera.functions.time import utc_day, utc_hour

__all__ = [
    "bind_columns",
    "field",
    "field_count",
    "java_double_text",
    "plain_double_text",
    "space_tokens",
    "split_fields",
    "strict_double",
    "strict_float",
    "strict_int",
    "trim_control",
    "utc_day",
    "utc_hour",
]
