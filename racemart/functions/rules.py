"""Domain rules: status groups, outcome flags, best qualifying time, bands and eras."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered status keyword rules: the first keyword found (ignoring case) decides the group.
STATUS_RULES = (
    ("finished", "Finished"),
    ("disqualified", "Other"),
    ("accident", "Accident"),
    ("collision", "Accident"),
    ("engine", "Mechanical"),
    ("gearbox", "Mechanical"),
    ("transmission", "Mechanical"),
    ("clutch", "Mechanical"),
    ("hydraulics", "Mechanical"),
    ("electrical", "Mechanical"),
    ("suspension", "Mechanical"),
    ("brakes", "Mechanical"),
    ("retired", "Other"),
    ("withdrew", "Other"),
)

# Starting-grid bands, right-closed: (lower, upper, label).
GRID_BANDS = (
    (0, 1, "P1"),
    (1, 3, "P2-3"),
    (3, 5, "P4-5"),
    (5, 10, "P6-10"),
    (10, 20, "P11-20"),
    (20, 30, "P21+"),
)

# Refuelling eras by season, right-closed: (lower, upper, label).
REFUELLING_ERAS = (
    (1949, 1993, "pre_refuelling"),
    (1993, 2010, "refuelling"),
    (2010, 2024, "modern_strategy"),
)

QUALI_SENTINEL = 9999


def keyword_classify(c: Column, rules=STATUS_RULES, default: str = "Other") -> Column:
    """Label text by the first rule whose keyword occurs in it, ignoring case."""
    low = F.lower(c)
    expr = None
    for keyword, label in rules:
        cond = low.contains(keyword)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def right_closed_bins(c: Column, bins) -> Column:
    """Label of the ``(lo, hi]`` interval holding the value; NULL outside every interval."""
    expr = None
    for lo, hi, label in bins:
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def grid_band(grid: Column) -> Column:
    return right_closed_bins(grid, GRID_BANDS)


def refuelling_era(year: Column) -> Column:
    return right_closed_bins(year, REFUELLING_ERAS)


def century_era(year: Column, split_year: int = 2000) -> Column:
    """``before_2000`` / ``from_2000`` split of seasons."""
    return F.when(year < split_year, f"before_{split_year}").when(year.isNotNull(), f"from_{split_year}")


def outcome_flags(finish_position: Column, points: Column) -> dict[str, Column]:
    """Three-valued outcome flags: NULL finish gives NULL podium and winner flags."""
    return {
        "is_podium": finish_position <= 3,
        "is_winner": finish_position == 1,
        "is_points_finish": points > 0,
        "finished_race": finish_position.isNotNull(),
    }


def best_time(*times: Column, sentinel: float | None = QUALI_SENTINEL, type_name: str = "decimal(10,4)") -> Column:
    """Least of the session times with each NULL counting as ``sentinel``.

    With ``sentinel=None`` a row without any time stays NULL.
    """
    if sentinel is None:
        return F.least(*times)
    return F.least(*[F.coalesce(t, F.lit(sentinel).cast(type_name)) for t in times])
