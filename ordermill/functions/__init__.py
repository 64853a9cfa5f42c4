"""Column expressions shared by batch and streaming jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from ordermill.functions.rules import (calendar_date, is_nan, meets_min_amount,
                                       normalized_text, with_create_date)
from ordermill.functions.clock import (epoch_millis, instant_to_wall_clock,
                                       ntz, seconds_between, wall_clock_text)
from ordermill.functions.money import amount_cents, has_whole_cents

__all__ = [
    "calendar_date", "is_nan", "meets_min_amount", "normalized_text",
    "with_create_date", "epoch_millis", "instant_to_wall_clock", "ntz",
    "seconds_between", "wall_clock_text", "has_whole_cents",
]
