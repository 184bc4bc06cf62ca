"""Column expressions shared by the jobs."""

from mealflow.functions.columns import (
    calendar_day,
    full_name,
    hours_between,
    month_of,
    normal_dish_name,
    on_day,
    seconds_between,
    to_day,
    wall_clock,
)

__all__ = [
    "calendar_day",
    "full_name",
    "hours_between",
    "month_of",
    "normal_dish_name",
    "on_day",
    "seconds_between",
    "to_day",
    "wall_clock",
]
