"""SQL fragment builders for the DuckDB reference queries in each package's ``sql`` module.

The reference queries favor clarity over scalability, using simple window functions and all-pairs joins.
The tests compare the output of the Spark jobs against them.
"""

import re

_WHITESPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def with_ctes(ctes: dict[str, str], query: str) -> str:
    """Prefix ``query`` with the CTEs it depends on. A CTE may reference earlier ones."""
    required_ctes: list[str] = []
    for name in reversed(ctes):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *required_ctes)):
            required_ctes.insert(0, f"{name} AS MATERIALIZED ({ctes[name]})")
    return (
        "WITH " + ",\n".join(required_ctes) + f"\n{query}" if required_ctes else query
    )


def trimmed(text: str) -> str:
    """Trim leading and trailing whitespace, returning null if blank."""
    return f"nullif(regexp_replace({text}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g'), '')"


def non_blank(text: str) -> str:
    """Return the text unchanged, or null if blank."""
    return f"CASE WHEN NOT regexp_full_match({text}, '{_WHITESPACE}*') THEN {text} END"


def ata_key(chapter: str) -> str:
    """Normalize an ATA chapter by trimming it and stripping leading zeros that precede a digit."""
    return rf"regexp_replace({trimmed(chapter)}, '^0+(\d)', '\1')"


def plain_number(text: str) -> str:
    """Parse a plain decimal number, returning null for any other format."""
    return rf"CASE WHEN regexp_full_match({text}, '-?\d+(\.\d+)?') THEN try_cast({text} AS DOUBLE) END"


def parse_date(text: str, year_last_format: str = "%d-%m-%Y") -> str:
    """Parse the date before the first space in a trimmed cell."""
    date = f"replace(split_part({text}, ' ', 1), '/', '-')"
    return rf"""CASE WHEN regexp_full_match({date}, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime({date}, '%Y-%m-%d')
        WHEN regexp_full_match({date}, '\d\d?-\d\d?-\d{{4}}') THEN try_strptime({date}, '{year_last_format}') END::DATE"""


def parse_timestamp(date: str, time_text: str) -> str:
    """Combine a date with the first time of day in a trimmed cell, defaulting to midnight if the cell is null."""
    time_of_day = (
        rf"regexp_extract(coalesce({time_text}, '0:0'), '\d\d?:\d\d?(:\d\d?)?')"
    )
    return f"try_strptime({date} || ' ' || {time_of_day}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])"


def stored_timestamp(prefix: str) -> str:
    """Build a stored event's ``start`` or ``release`` timestamp from its date and time columns."""
    is_valid = rf"regexp_full_match({prefix}_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
    return (
        f"CASE WHEN {is_valid} THEN {prefix}_date + try_cast({prefix}_time AS TIME) END"
    )


def parse_hours(text: str) -> str:
    """Parse a trimmed duration cell into hours."""

    def parse_field(start: int) -> str:
        return f"try_cast(substr({text}, {start}, 2) AS DOUBLE)"

    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN ({parse_field(6)} - 1) * 744 + {parse_field(9)} * 24 + {parse_field(12)} + {parse_field(15)} / 60
        WHEN regexp_full_match({text}, '\d+:\d\d?(:\d\d?)?')
            THEN try_cast(split_part({text}, ':', 1) AS DOUBLE) + try_cast(split_part({text}, ':', 2) AS DOUBLE) / 60
        ELSE {plain_number(text)} END"""


def rich_text(text: str) -> str:
    """Format free text for storage by truncating it and converting newlines to ``<br />``."""
    return f"replace(replace(left({text}, 40000), chr(13), ''), chr(10), '<br />')"


def plain_text(text: str) -> str:
    """Format rich text for export by replacing ``<br>`` tags with ``//`` and stripping other tags."""
    return rf"coalesce(regexp_replace(regexp_replace({text}, '<br */?>', ' // ', 'gi'), '<[^>\n]*>', '', 'g'), '')"


def month_from_path(path: str) -> str:
    """Extract the reference month from a file path."""

    def find_last_segment(low: int, high: int) -> str:
        in_range = rf"regexp_full_match(s, '\d+') AND try_cast(s AS INTEGER) BETWEEN {low} AND {high}"
        return (
            f"list_filter(string_split({path}, '/'), lambda s: {in_range})[-1]::INTEGER"
        )

    return f"make_date({find_last_segment(2001, 2199)}, {find_last_segment(1, 12)}, 1)"


def feed_from_path(path: str) -> str:
    """Derive the feed from the airline name in a file path."""
    return f"""CASE WHEN contains({path}, 'AMBRA LINHAS') THEN 'ambra' WHEN contains({path}, 'VINDSKAR') THEN 'vindskar'
        WHEN contains({path}, 'AIR STEPPARA') THEN 'steppara' WHEN contains({path}, 'FIRNHORN AIRWAYS') THEN 'firnhorn'
        WHEN contains({path}, 'ZUBRAVA') THEN 'zubrava'
            WHEN contains({path}, 'POLDERIK REGIONAL') THEN 'polderik' END"""
