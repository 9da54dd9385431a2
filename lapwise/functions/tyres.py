"""Tyre compounds and related sporting regulations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapwise.functions import ColumnOrName, as_column

UNKNOWN_COMPOUND = "UNK"
DRY_COMPOUNDS = ("A1", "A2", "A3", "A4", "A5", "A6", "A7")
WET_COMPOUNDS = ("I", "W")

# Season-specific names of the absolute compounds, ordered from hardest to softest.
COMPOUND_NAMES_BY_SEASON = {
    2014: {"A1": "hard", "A2": "medium", "A3": "soft", "A4": "supersoft"},
    2015: {"A1": "hard", "A2": "medium", "A3": "soft", "A4": "supersoft"},
    2016: {
        "A1": "hard",
        "A2": "medium",
        "A3": "soft",
        "A4": "supersoft",
        "A5": "ultrasoft",
    },
    2017: {
        "A1": "hard",
        "A2": "medium",
        "A3": "soft",
        "A4": "supersoft",
        "A5": "ultrasoft",
    },
    2018: {
        "A1": "superhard",
        "A2": "hard",
        "A3": "medium",
        "A4": "soft",
        "A5": "supersoft",
        "A6": "ultrasoft",
        "A7": "hypersoft",
    },
    2019: {"A2": "C1", "A3": "C2", "A4": "C3", "A6": "C4", "A7": "C5"},
}

# The top ten on the grid start a dry race on their qualifying tyres, which are already two laps old.
USED_SET_GRID_SLOTS = 10
USED_SET_AGE = 2


def compound_name(
    season: ColumnOrName,
    compound: ColumnOrName,
    names: Mapping[int, Mapping[str, str]] = COMPOUND_NAMES_BY_SEASON,
) -> Column:
    """Look up an absolute compound's name for the season, returning null if there is no mapping."""
    season = as_column(season)
    compound = as_column(compound)
    name_expr = F.lit(None).cast("string")
    for year, names_by_code in names.items():
        lookup = F.create_map(
            *(F.lit(text) for pair in names_by_code.items() for text in pair)
        )
        name_expr = F.when(
            season == year, F.try_element_at(lookup, compound)
        ).otherwise(name_expr)
    return name_expr


def parse_available_compounds(compounds: ColumnOrName = "availablecompounds") -> Column:
    """Split a race's comma-separated compounds into an array, trimming spaces and dropping empty items."""
    return F.array_remove(F.split(F.trim(compounds), " *, *"), "")


def start_age(
    grid_slot: ColumnOrName,
    compound: ColumnOrName,
    wet_compounds: Sequence[str] = WET_COMPOUNDS,
) -> Column:
    """Return the tyre age in laps at the start of the race. An unknown compound is treated as dry."""
    is_wet = F.coalesce(as_column(compound).isin(*wet_compounds), F.lit(False))
    is_used_set = as_column(grid_slot).between(1, USED_SET_GRID_SLOTS) & ~is_wet
    return F.when(is_used_set, USED_SET_AGE).otherwise(0).cast("long")
