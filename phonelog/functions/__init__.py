"""Column expressions shared by the operators: record fields, keys and times."""

from phonelog.functions.fields import (
    ERROR_KEY,
    FAMILY,
    QUALIFIER,
    base_name,
    day_key,
    delivery_day,
    field,
    is_hidden_file,
    only_spaces,
    parent_dir,
    parse_count,
    split_fields,
    tel_key,
)
from phonelog.functions.times import cell_header, epoch_millis, lenient_time, slash_time

__all__ = [
    "ERROR_KEY",
    "FAMILY",
    "QUALIFIER",
    "base_name",
    "cell_header",
    "day_key",
    "delivery_day",
    "epoch_millis",
    "field",
    "is_hidden_file",
    "lenient_time",
    "only_spaces",
    "parent_dir",
    "parse_count",
    "slash_time",
    "split_fields",
    "tel_key",
]
