"""String helpers for race tags and location patterns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapwise.functions import ColumnOrName, as_column

# Well within the 255-byte file name limit, leaving room for a race id.
_MAX_FOLDER_NAME = 120


def race_tag(
    location: ColumnOrName = "location", season: ColumnOrName = "season"
) -> Column:
    """Build the label for a race's outputs, such as ``Karsholt_Ring_2017``. Null if either input is null."""
    return F.concat(
        F.translate(location, " ", "_"), F.lit("_"), as_column(season).cast("string")
    )


def sanitize_folder_name(text: ColumnOrName) -> Column:
    """Convert a string to a folder name that is valid on any file system. Different inputs may collide."""
    return F.substring(
        F.regexp_replace(text, r"[^A-Za-z0-9_-]", "-"), 1, _MAX_FOLDER_NAME
    )


def matches_pattern(text: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Match the whole string against a LIKE pattern: ``%`` matches any character sequence and ``_`` one character.

    Unlike ``ILIKE``, there is no escape character and matching is case-insensitive only for ASCII letters.
    Returns false if either input is null or the pattern is empty.
    """
    regex = F.regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    regex = F.translate(regex, "_", ".")
    # The first match of a segment between two '%' always suffices, so use an atomic group to prevent backtracking.
    regex = F.regexp_replace(regex, r"%([^%]*)(?=%)", r"(?>.*?$1)")
    regex = F.concat(
        F.lit(r"(?is)\A"), F.regexp_replace(regex, "%", ".*"), F.lit(r"\z")
    )
    return F.coalesce(
        (as_column(pattern) != "") & F.regexp_like(text, regex), F.lit(False)
    )


def join_sorted_distinct(items: ColumnOrName) -> Column:
    """Join an array's distinct non-null strings with commas, in code point order. Returns '' if there are none."""
    return F.concat_ws(",", F.sort_array(F.array_distinct(items)))
