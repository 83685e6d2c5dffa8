"""Column expressions shared by the parsers and operators."""

from linework.functions.lines import (
    bracket_date,
    bracket_event_time,
    field,
    fields,
    is_blank,
    is_decimal,
    is_empty_or_blank,
    is_signed_int,
    leading_token,
    parent_folder,
    prefix_bucket,
    strip_cr,
)
