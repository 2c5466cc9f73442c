"""Column expressions for extracting metadata from source file paths."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_date,
    regexp_extract_all,
    substring_index,
    translate,
    try_element_at,
    when,
)

_MONTH = r"[1-9]|1[0-2]"
_YEAR = r"(?!2000)2[01]\d\d"


def _last_numeric_segment(path: Column, pattern: str) -> Column:
    matches = regexp_extract_all(path, lit(rf"(?:\A|/)0*({pattern})(?=/|\z)"), 1)
    return try_element_at(matches, lit(-1)).cast("int")


def reference_month(path: Column) -> Column:
    """Extract a file's reference month from its path. Return null if the year or month is missing.

    The month is the last all-digit segment in the range 1-12, and the year is the last in 2001-2199.
    """
    return make_date(
        _last_numeric_segment(path, _YEAR), _last_numeric_segment(path, _MONTH), lit(1)
    )


def file_name(path: Column) -> Column:
    """Return the basename of a path (the text after the last slash)."""
    return substring_index(path, "/", -1)


def route_by_path(path: Column, routes: Mapping[str, str]) -> Column:
    """Return the name of the first route whose marker is a substring of the path (case-sensitive)."""
    return coalesce(
        *(when(path.contains(marker), name) for name, marker in routes.items())
    )


def file_key(path: Column) -> Column:
    """Normalise a path to its file history key: map ``\\`` to ``/``, ``ø`` to ``o`` and ``@`` to ``a``."""
    return translate(path, "\\ø@", "/oa")
