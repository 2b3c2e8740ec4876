"""String-based catalogue flags and formatting helpers for order type reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The departments that sell food and drink.
GROCERY_DEPARTMENTS = (
    "frozen",
    "bakery",
    "produce",
    "alcohol",
    "international",
    "beverages",
    "dry goods pasta",
    "bulk",
    "meat seafood",
    "pantry",
    "breakfast",
    "canned goods",
    "dairy eggs",
    "snacks",
    "deli",
)
# Weekday names indexed by order_dow, and the placeholder for order types without a description.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
NO_DESCRIPTION = "No description available yet"


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def organic_flag(product_name: Column) -> Column:
    """Return 1 if the product name contains the substring 'organic' (case-insensitive), else 0."""
    return to_flag(product_name.rlike("(?i)organic"))


def grocery_flag(department: Column) -> Column:
    """Return 1 if the department sells food or drink, else 0."""
    return to_flag(department.isin(*GROCERY_DEPARTMENTS))


def format_percentage(fraction: Column) -> Column:
    """Format a fraction as a locale-independent percentage such as '6.2%', rounding half to even."""
    return F.concat(
        F.bround(fraction * 100, 1).cast("decimal(38, 1)").cast("string"), F.lit("%")
    )


def format_time_of_week(weekday: Column, hour: Column) -> Column:
    """Format a weekday and hour like '9:00 on Monday'. Returns null for a weekday outside 0 to 6."""
    return F.concat(
        hour.cast("string"), F.lit(":00 on "), F.get(F.lit(list(WEEKDAYS)), weekday)
    )


def description_or_placeholder(description: Column) -> Column:
    """Return the description, or a placeholder if it is null or empty."""
    return F.when(description != "", description).otherwise(NO_DESCRIPTION)
