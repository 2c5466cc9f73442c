"""Column expressions for registrations, ATA chapters, record IDs, part numbers and code names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    lpad,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    to_json,
    upper,
    when,
)

from groundtime.functions.text import first_match, null_if_empty, trimmed

# Placeholders that analysts enter for an unknown root cause or supplier.
PLACEHOLDER_NAMES = ("NOT CLASSIFIED", "N/A", "0", "NI")

# Matches part or serial numbers that contain only words, such as "N/A" or "not sent".
WORDS_ONLY_PATTERN = r"\A[A-z/\- ]+\z"


def prefix_registration(registration: Column, country: str) -> Column:
    """Prepend the country prefix and a hyphen, unless the registration already starts with that prefix."""
    return regexp_replace(registration, rf"\A(?!\Q{country}\E)", f"{country}-")


def compact_registration(registration: Column) -> Column:
    """Remove the first hyphen from a registration. Return null if it has no hyphen."""
    return when(registration.contains("-"), array_join(split(registration, "-", 2), ""))


def clean_station(station: Column) -> Column:
    """Strip the hangar suffix ``-H`` from a station code."""
    return null_if_empty(regexp_replace(station, r"-H\z", ""))


def ata_key(chapter: Column | str) -> Column:
    """Normalise an ATA chapter for use as a join key: ``05``, ``005`` and ``5`` all become ``5``."""
    return regexp_replace(trimmed(chapter), r"\A0+(?=\d)", "")


def ata_two_digit(chapter: Column) -> Column:
    """Format an ATA chapter as stored in root codes: ``5.9`` becomes ``05`` and ``321`` is unchanged."""
    integer_part = first_match(trimmed(chapter), r"\A0*(\d+)(?:\.\d+)?\z", 1)
    return when(length(integer_part) == 1, lpad(integer_part, 2, "0")).otherwise(
        integer_part
    )


def canonical_id(number: Column) -> Column:
    """Strip the trailing ``.0`` from an ID read as a float: ``1200.0`` becomes ``1200``."""
    return null_if_empty(regexp_replace(number, r"\.0+\z", ""))


def positive_or_null(number: Column) -> Column:
    """Return the ID if it is all digits and positive. Sentinel values such as ``0`` and ``-1`` become null."""
    return when(number.rlike(r"\A0*[1-9]\d*\z"), number)


def clean_code_name(name: Column) -> Column:
    """Trim and upper-case a root-code or supplier name. Return null for a placeholder."""
    cleaned = upper(trimmed(name))
    return when(~cleaned.isin(*PLACEHOLDER_NAMES), cleaned)


def scrub_part_number(number: Column) -> Column:
    """Return the part or serial number, or null if it contains only words."""
    return when(~number.rlike(WORDS_ONLY_PATTERN), number)


def valid_identifier_or_null(number: Column) -> Column:
    """Return a stored part or serial number if it is a valid identifier (contains a digit), otherwise null."""
    return when(number.rlike(r"\d"), number)


def generate_record_id(prefix: str, version: int, *natural_key: Column | str) -> Column:
    """Generate a deterministic surrogate key for a new record, stable across task retries and reruns.

    The hash includes the store version because a natural key can be edited and its old value later reused.
    """
    key_json = to_json(struct(lit(version).alias("version"), *natural_key))
    return concat(lit(f"{prefix}-"), substring(sha2(key_json, 256), 1, 32))
