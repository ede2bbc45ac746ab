"""Column expressions shared by the operators."""

from iophase.functions.ids import (
    combo_key, id_count, id_set, is_busy, is_idle,
)
from iophase.functions.time import (
    MICROS_PER_DAY, MICROS_PER_HOUR, idiv, trace_day, us_to_days, us_to_hours,
)
