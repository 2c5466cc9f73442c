"""Declarative specifications for airline spreadsheet layouts.

Feeds are defined as configuration. All declared feeds are compiled into one query plan that branches on
the ``feed`` column, so the sheets are scanned once regardless of the number of airlines.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from groundtime.functions.paths import route_by_path
from groundtime.functions.timing import duration_hours, parse_date

Converter = Callable[[Column], Column]
# An expression over a row's fields. Wrapped in a callable because building a Column requires an active SparkSession.
Formula = Callable[[], Column]

BY_KEY = "key"
BY_WORK_ORDER = "work_order"


def unchanged(value: Column) -> Column:
    """Return ``value`` unchanged (the identity converter)."""
    return value


@dataclass(frozen=True)
class Layout:
    """The sheet and column mapping for one record type in a workbook.

    Attributes:
        sheet: The exact sheet name or zero-based sheet index.
        columns: Maps each field to its trimmed, lower-case header. All columns are required.
        convert: Per-field converters, applied to the trimmed cell. A ``pandas_udf`` is also accepted.
        keep: Row filter predicate, evaluated after the conversions.
        repairs: Cell overrides applied before header detection, keyed by row number and column letter.
        needs_month: Whether a file's path must contain a month for the file to be valid.
    """

    sheet: str | int
    columns: Mapping[str, str]
    convert: Mapping[str, Converter] = field(default_factory=dict)
    keep: Formula | None = None
    repairs: Mapping[int, Mapping[str, str | None]] = field(default_factory=dict)
    needs_month: bool = True


@dataclass(frozen=True)
class Cause:
    """Maps a label in a block's category column to the share field that its rows are aggregated into."""

    share_field: str
    label: str
    exact: bool = False


@dataclass(frozen=True)
class Feed:
    """Parsing and matching configuration for one airline's files.

    Attributes:
        name: The feed's short name.
        airline: The airline's name as it appears in file paths and interruption records.
        events: The layout of the event sheet.
        read_date: Parses a date cell into a date.
        read_duration: Parses a non-empty duration cell into hours.
        match_rules: Rules for matching events to interruptions: ``BY_KEY``, ``BY_WORK_ORDER`` or both.
        pilot_reports: The layout of the pilot report sheet in the same workbook.
        report_registration: Converts an event's registration to the format used in pilot reports.
        causes: Set when each event is a block with one row per cause. The first matching cause is used.
        compose: Formulas for canonical fields, applied after matching. They can reference the layout's
            fields, ``ata_key``, ``report_cause`` and ``report_action``.
    """

    name: str
    airline: str
    events: Layout
    read_date: Converter = parse_date
    read_duration: Converter = duration_hours
    match_rules: tuple[str, ...] = ()
    pilot_reports: Layout | None = None
    report_registration: Converter = unchanged
    causes: tuple[Cause, ...] = ()
    compose: Mapping[str, Formula] = field(default_factory=dict)


class Feeds:
    """A collection of feeds in routing order, some or all of which are selected for reading.

    Routing always uses the full list, so selecting a subset never changes which feed a file is assigned to.
    """

    def __init__(self, feeds: Iterable[Feed], selected: Iterable[Feed] | None = None):
        self._routed = tuple(feeds)
        self._selected = self._routed if selected is None else tuple(selected)
        if len({feed.name for feed in self._routed}) < len(self._routed):
            raise ValueError("Feed names must be unique.")

    def __iter__(self) -> Iterator[Feed]:
        return iter(self._selected)

    def __len__(self) -> int:
        return len(self._selected)

    @property
    def names(self) -> list[str]:
        """The names of the selected feeds."""
        return [feed.name for feed in self]

    def plus(self, *feeds: Feed) -> "Feeds":
        """Return a copy with ``feeds`` selected and appended to the routing order."""
        return Feeds(self._routed + feeds, self._selected + feeds)

    def having(self, predicate: Callable[[Feed], object]) -> "Feeds":
        """Select the feeds that satisfy ``predicate``."""
        return Feeds(self._routed, filter(predicate, self))

    def only(self, *names: str) -> "Feeds":
        """Select feeds by name."""
        unknown = sorted(set(names) - set(self.names))
        if unknown:
            raise ValueError(f"Unknown feeds: {', '.join(unknown)}.")
        return self.having(lambda feed: feed.name in names)

    def route(self) -> Column:
        """Return the feed name for a row's ``source_file``, or null if no feed matches."""
        return route_by_path(
            col("source_file"), {feed.name: feed.airline for feed in self._routed}
        )

    def of_airline(self, airline: Column) -> Column:
        """Return the name of the selected feed whose airline equals ``airline``, or null if there is none."""
        return coalesce(
            *(when(airline == feed.airline, feed.name) for feed in self),
            lit(None).cast("string"),
        )

    def includes_row(self) -> Column:
        """Return a predicate that is true for rows whose ``feed`` is selected."""
        return col("feed").isin(self.names)

    def choose(
        self,
        get_option: Callable[[Feed], Hashable],
        build_expr: Callable[..., Column] = lit,
    ) -> Column:
        """Build a CASE expression that evaluates ``build_expr(get_option(feed))`` for each row's feed.

        Every row must belong to a selected feed. Feeds with equal options share one branch, which
        keeps the generated code small.
        """
        feeds_by_option = defaultdict(list)
        for feed in self:
            feeds_by_option[get_option(feed)].append(feed.name)
        *other_options, most_common_option = sorted(
            feeds_by_option, key=lambda value: len(feeds_by_option[value])
        )
        case_expr = build_expr(most_common_option)
        for value in other_options:
            case_expr = when(
                col("feed").isin(feeds_by_option[value]), build_expr(value)
            ).otherwise(case_expr)
        return case_expr
