"""Column expressions shared by the operators: parsing, local calendar, changes."""

from quarterhour.functions.parsing import (
    is_on_quarter_hour, parse_decimal, parse_instant, text_kind, value_dtype)
from quarterhour.functions.calendar import calendar_fields, local_time
from quarterhour.functions.change import movement_label, relative_change, round_half_even
