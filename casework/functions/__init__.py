"""Column expressions used across the analyses."""

from casework.functions.dates import month_end, month_start, parse_short_dmy, week_block
from casework.functions.numeric import round_half_up, round_ratio
from casework.functions.text import (
    clean_label, first_decimal, first_whole_number, id_list, is_missing_text,
)

__all__ = [
    "clean_label", "first_decimal", "first_whole_number", "id_list", "is_missing_text",
    "round_ratio", "round_half_up", "month_start", "month_end", "parse_short_dmy", "week_block",
]
