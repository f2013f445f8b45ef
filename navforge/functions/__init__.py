"""Column expressions shared by every operator."""

from navforge.functions.keys import md5_key, surrogate_key
from navforge.functions.parsing import (
    day_first_date,
    is_iso_date_text,
    is_whole_number_text,
    whole_number,
)

__all__ = [
    "day_first_date",
    "is_iso_date_text",
    "is_whole_number_text",
    "md5_key",
    "surrogate_key",
    "whole_number",
]
