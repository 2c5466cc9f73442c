"""Column expressions for blank cells, narratives and the store's rich text format."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat_ws,
    contains,
    get,
    instr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    substr,
    substring,
    substring_index,
    when,
)

# Maximum narrative length that the store accepts, in characters before markup is added.
MAX_NARRATIVE_LENGTH = 40_000

# Values that represent boolean true in analysts' spreadsheets.
TRUE_STRINGS = ("True", "Verdadeiro", "1")


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first regex match, or null if none (``regexp_extract`` returns an empty string)."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def has_text(cell: Column | str) -> Column:
    """Check whether a cell contains a non-whitespace character. Return null for null input."""
    return rlike(cell, lit(r"(?U)\S"))


def non_blank(cell: Column) -> Column:
    """Return the cell unchanged, or null if it is blank."""
    return when(has_text(cell), cell)


def trimmed(cell: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Return null if the cell is blank."""
    return first_match(cell, r"(?sU)\S(?:.*\S)?")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def first_non_blank(*cells: Column) -> Column:
    """Return the first non-blank cell without trimming it."""
    return coalesce(*map(non_blank, cells))


def compose(*parts: Column | str) -> Column:
    """Concatenate string literals and columns into one narrative, skipping nulls."""
    return concat_ws("", *map(lit, parts))


def split_problem_action(narrative: Column) -> tuple[Column, Column]:
    """Split ``PROB: ... ACTION: ...`` at its first action marker.

    If either marker is missing, both returned columns contain the full narrative.
    """
    has_markers = narrative.contains("PROB:") & narrative.contains("ACTION:")
    problem = substring_index(narrative, "ACTION:", 1)
    action = substr(narrative, instr(narrative, "ACTION:"))
    return when(has_markers, problem).otherwise(narrative), when(
        has_markers, action
    ).otherwise(narrative)


def rich_text(narrative: Column, limit: int = MAX_NARRATIVE_LENGTH) -> Column:
    """Format a narrative for the store: truncate to ``limit`` characters and convert line breaks to tags."""
    without_cr = replace(substring(narrative, 1, limit), lit("\r"))
    return replace(without_cr, lit("\n"), lit("<br />"))


def plain_text(markup: Column | str) -> Column:
    """Strip tags for the review sheet, replacing break tags with `` // `` and null with an empty string.

    HTML entities are not decoded, and a ``<`` with no closing ``>`` on the same line is kept as literal text.
    """
    with_breaks = regexp_replace(markup, "(?i)<br */?>", " // ")
    # The second alternative consumes the rest of the line after an unclosed "<", which keeps the scan linear.
    stripped = regexp_replace(with_breaks, r"<[^>\n]*+>|(<[^>\n]*+)", "$1")
    return coalesce(when(contains(markup, lit("<")), stripped), markup, lit(""))


def words(text: Column) -> Column:
    """Tokenise text into lower-case runs of ASCII letters, preserving order."""
    normalised = lower(regexp_replace(text, "[^A-Za-z]+", " "))
    return array_remove(split(normalised, " "), "")


def parse_flag(cell: Column) -> Column:
    """Return true for values in ``TRUE_STRINGS`` and false for anything else, including blanks and nulls."""
    return coalesce(cell.isin(*TRUE_STRINGS), lit(False))
