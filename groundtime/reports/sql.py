"""DuckDB reference queries for the exact (non-approximate) reports."""

from groundtime.feeds import sql as feeds
from groundtime.sources import sql as sources
from groundtime.sqltext import ata_key, non_blank, stored_timestamp, trimmed, with_ctes


def _sum_hours_sql(condition: str = "true") -> str:
    return (
        f"coalesce(sum(downtime_hours) FILTER (downtime_hours >= 0 AND {condition}), 0)"
    )


def _normalize_registration_sql(registration: str) -> str:
    return f"nullif(upper(regexp_replace({registration}, '[^A-Za-z0-9]', '', 'g')), '')"


def _code_exists_sql(code_type: str) -> str:
    return f"{code_type}_id IN (SELECT {code_type}_id FROM {code_type}s)"


def _parse_id_sql(column: str) -> str:
    return (
        rf"nullif(regexp_extract({trimmed(column)}, '^(\d*[1-9]\d*)(\.0+)?$', 1), '')"
    )


_MONTH_BOUNDS = (
    "min(reference_month) AS first_month, max(reference_month) AS last_month"
)

STEPS = {
    **sources.STEPS,
    **feeds.STEPS,
    "stored": f"""
        SELECT *, {stored_timestamp("start")} AS started, {stored_timestamp("release")} AS released,
            {ata_key("ata_chapter")} AS ata_key
        FROM downtime_events""",
}

DELIVERY_GAPS = with_ctes(
    STEPS,
    """SELECT feed, reference_month, count(source_file) AS files, count(source_file) = 0 AS missing,
        min(delivered_at) AS first_delivery, max(delivered_at) AS last_delivery,
        (max(delivered_at)::DATE - (reference_month + INTERVAL 1 MONTH)::DATE)::INTEGER AS days_to_last
    FROM (SELECT feed, unnest(generate_series(DATE '2022-03-01', DATE '2024-01-01', INTERVAL 1 MONTH))::DATE
        AS reference_month
        FROM layouts)
    LEFT JOIN (scanned_files JOIN drop_files USING (source_file)) USING (feed, reference_month) GROUP BY 1, 2""",
)

HEADER_DRIFT = with_ctes(
    STEPS,
    f"""SELECT feed, column_name, bool_or(list_position(wanted, column_name) IS NOT NULL) AS required,
        count(*) AS files_with, max(all_files) - count(*) AS files_without,
        count(DISTINCT list_position(column_names, column_name)) AS positions, {_MONTH_BOUNDS}
    FROM (SELECT *, count(*) OVER (PARTITION BY feed) AS all_files, unnest(list_distinct(column_names)) AS column_name
        FROM checked_files WHERE reference_month IS NOT NULL AND column_names IS NOT NULL)
    GROUP BY 1, 2""",
)

FEED_QUALITY_REPORT = with_ctes(
    STEPS,
    """SELECT feed, reference_month, count(DISTINCT source_file) AS files, count(*) AS event_rows,
        count(*) - count(registration) AS no_registration, count(*) - count(station) AS no_station,
        count(*) - count(ata_chapter) AS no_chapter, count(*) - count(start_date) AS no_start,
        count(*) - count(release_date) AS no_release, count(*) - count(downtime_hours) AS no_hours,
        count(*) FILTER (released < started) AS reversed, count(*) FILTER (start_date < reference_month) AS late
    FROM timed_rows GROUP BY 1, 2""",
)

UNKNOWN_REGISTRATIONS = with_ctes(
    STEPS,
    f"""SELECT registration, count(*) AS event_rows, count(DISTINCT source_file) AS files, {_MONTH_BOUNDS},
        (SELECT min(aircraft_id) FROM aircraft a WHERE {_normalize_registration_sql("a.registration")} = {_normalize_registration_sql("e.registration")})
            AS likely_aircraft_id
    FROM timed_rows e ANTI JOIN aircraft USING (registration) WHERE registration IS NOT NULL GROUP BY e.registration""",
)

RESENT_CORRECTIONS = with_ctes(
    {
        **STEPS,
        "sent_versions": """
            SELECT feed, registration, start_date, start_time,
                list({'file': source_file, 'day': release_date, 'clock': release_time, 'station': station}
                    ORDER BY delivered_at, source_file) AS v
            FROM (SELECT * FROM timed_rows JOIN drop_files USING (source_file)
                WHERE registration IS NOT NULL AND start_date IS NOT NULL
                QUALIFY row_no = min(row_no) OVER (PARTITION BY source_file, registration, started))
            GROUP BY ALL""",
    },
    """SELECT * EXCLUDE (v), len(v) AS versions, v[1].file AS first_file, v[-1].file AS last_file,
        v[1].day AS first_release_date, v[-1].day AS last_release_date, v[1].clock AS first_release_time,
        v[-1].clock AS last_release_time, v[1].station AS first_station, v[-1].station AS last_station
    FROM sent_versions
    WHERE first_release_date IS DISTINCT FROM last_release_date OR first_release_time IS DISTINCT FROM last_release_time
        OR first_station IS DISTINCT FROM last_station""",
)

MATCH_COVERAGE = with_ctes(
    STEPS,
    """SELECT feed, reference_month, count(*) AS events, count(*) FILTER (problems > 0) AS with_interruption,
        count(*) FILTER (problems > 1) AS ambiguous, count(*) FILTER (reports > 0) AS with_pilot_report,
        count(*) FILTER (problems + reports = 0) AS unmatched, with_interruption / count(*) AS interruption_rate
    FROM (SELECT e.feed, e.reference_month, source_file, row_no, count(*) FILTER (kind = 'interruption') AS problems,
            count(*) FILTER (kind = 'pilot_report') AS reports
        FROM timed_rows e LEFT JOIN all_matches USING (source_file, row_no) GROUP BY ALL)
    WHERE feed NOT IN ('steppara', 'zubrava') GROUP BY 1, 2""",
)

UNMATCHED_INTERRUPTIONS = with_ctes(
    STEPS,
    """SELECT problem_id, i.feed, i.reference_month, i.event_date, i.registration,
        count(row_no) OVER (PARTITION BY problem_id) AS candidates, source_file AS near_file, row_no AS near_row_no,
        (e.event_date - i.event_date)::INTEGER AS days_off
    FROM scoped_problems i ANTI JOIN problem_pairs USING (problem_id)
    LEFT JOIN timed_rows e ON e.feed = i.feed AND e.registration = i.registration AND e.ata_key = i.ata_key
        AND abs(e.event_date - i.event_date) <= 1
    QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY abs(days_off), source_file, row_no) = 1""",
)

_CHILD_ISSUES = " UNION ALL ".join(
    f"""SELECT '{entity}', {id_col}, unnest([
        if(event_id IN (SELECT event_id FROM downtime_events), NULL, 'no_event'), if({has_code}, NULL, 'no_code'),
        if(EXISTS (FROM {table} t WHERE t.{id_col} < c.{id_col} AND t.event_id = c.event_id
            AND t.{subject_col} = c.{subject_col}),
            'repeated', NULL)])
    FROM {table} c"""
    for entity, table, id_col, subject_col, has_code in (
        (
            "fail_link",
            "event_fail_codes",
            "link_id",
            "fail_code_id",
            _code_exists_sql("fail_code"),
        ),
        (
            "root_link",
            "event_root_codes",
            "link_id",
            "root_code_id",
            _code_exists_sql("root_code"),
        ),
        ("removal", "part_removals", "removal_id", "name", "true"),
    )
)

STORE_INTEGRITY_AUDIT = with_ctes(
    STEPS,
    f"""SELECT * FROM (
        SELECT 'event' AS entity, event_id AS record_id, unnest([
            if(aircraft_id IN (SELECT aircraft_id FROM aircraft), NULL, 'no_aircraft'),
            if(started IS NULL, 'no_start', NULL), if(released < started, 'reversed', NULL),
            if(released >= started AND abs(round(downtime_hours * 3600) - date_diff('second', started,
            released)) > 1800,
                'hours_mismatch', NULL)]) AS issue
        FROM stored UNION ALL {_CHILD_ISSUES})
    WHERE issue IS NOT NULL""",
)

PROBLEM_LINK_AUDIT = rf"""
    SELECT DISTINCT event_id, e.problem_id AS stored_value, id AS problem_id,
        CASE WHEN id IS NULL THEN 'unreadable' WHEN i.problem_id IS NULL THEN 'unknown'
            WHEN {trimmed("e.registration")} <> {trimmed("i.registration")} THEN 'other_aircraft'
            WHEN start_date <> event_date THEN 'other_date' ELSE 'ok' END AS status,
        (start_date - event_date)::INTEGER AS days_apart
    FROM (SELECT *, try_cast(regexp_extract({trimmed("problem_id")}, '^(\d{{1,18}})(\.0+)?$', 1) AS BIGINT) AS id
        FROM downtime_events WHERE {non_blank("problem_id")} IS NOT NULL) e
    LEFT JOIN interruptions i ON id = i.problem_id"""

INCIDENT_CLUSTERS = f"""
    WITH RECURSIVE
        keyed AS (SELECT event_id, airline, start_date, {_parse_id_sql("problem_id")} AS problem,
        {_parse_id_sql("log_number")} AS job
            FROM downtime_events),
        ties AS (SELECT a.event_id AS one, b.event_id AS other FROM keyed a JOIN keyed b USING (problem)
            UNION SELECT a.event_id, b.event_id FROM keyed a JOIN keyed b USING (airline, job)),
        reach(origin, event_id) AS (SELECT event_id, event_id FROM keyed
            UNION SELECT origin, other FROM reach JOIN ties ON event_id = one)
    SELECT origin AS event_id, min(reach.event_id) AS incident_id, count(*) AS incident_events,
        min(start_date) AS first_start, max(start_date) AS last_start
    FROM reach JOIN keyed USING (event_id) GROUP BY origin"""

OVERLAPPING_EVENTS = with_ctes(
    STEPS,
    """SELECT e.event_id, aircraft_id, e.started AS started_at, c.event_id AS covering_event_id,
        c.released AS covered_until
    FROM stored e JOIN stored c USING (aircraft_id)
    WHERE (c.started < e.started OR c.started = e.started AND c.event_id < e.event_id) AND e.started < c.released
    QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY c.released DESC, c.event_id) = 1""",
)

AIRCRAFT_MONTHLY_AVAILABILITY = with_ctes(
    {
        **STEPS,
        "clipped": """
            SELECT event_id, aircraft_id, m::DATE AS month_start, greatest(started, m) AS since,
                least(released, m + INTERVAL 1 MONTH) AS until
            FROM (SELECT *, unnest(range(date_trunc('month', started)::TIMESTAMP, released, INTERVAL 1 MONTH)) AS m
                FROM stored WHERE aircraft_id IS NOT NULL AND released > started)""",
        "sweep": """
            SELECT *, sum(step) OVER timeline AS open_events, date_diff('second', t, lead(t) OVER timeline) AS gap
            FROM (SELECT event_id, aircraft_id, month_start, unnest([since, until]) AS t, unnest([1, -1]) AS step
            FROM clipped)
            WINDOW timeline AS (PARTITION BY aircraft_id, month_start ORDER BY t, event_id)""",
    },
    """SELECT aircraft_id, month_start, count(DISTINCT event_id) AS events,
        sum(gap) FILTER (open_events > 0) / 3600 AS down_hours,
        1 - down_hours / (24 * day(last_day(month_start))) AS availability
    FROM sweep GROUP BY 1, 2""",
)

REPEAT_DEFECTS = with_ctes(
    STEPS,
    """SELECT event_id, aircraft_id, ata_key, start_date, lag(event_id) OVER timeline AS previous_event_id,
        (start_date - lag(start_date) OVER timeline)::INTEGER AS days_since,
        (SELECT count(*) FROM stored o WHERE o.aircraft_id = e.aircraft_id AND o.ata_key = e.ata_key
            AND e.start_date - o.start_date BETWEEN 0 AND 15) AS events_in_window
    FROM stored e WHERE aircraft_id IS NOT NULL AND start_date IS NOT NULL AND ata_key IS NOT NULL
    WINDOW timeline AS (PARTITION BY aircraft_id, ata_key ORDER BY start_date, start_time NULLS FIRST, event_id)
    QUALIFY days_since <= 15""",
)

REPLACEMENT_CHAINS = rf"""
    WITH RECURSIVE
        swaps AS (SELECT r.*, aircraft_id, start_date,
        row_number() OVER (ORDER BY {stored_timestamp("start")}, removal_id) AS turn
            FROM part_removals r JOIN downtime_events USING (event_id)
            WHERE aircraft_id IS NOT NULL AND {stored_timestamp("start")} IS NOT NULL),
        steps AS (SELECT r.removal_id, r.aircraft_id, p.removal_id AS previous_removal_id,
                (r.start_date - p.start_date)::INTEGER AS days_fitted
            FROM swaps r LEFT JOIN swaps p ON p.aircraft_id = r.aircraft_id AND p.pn_on = r.name AND p.sn_on = r.sn_off
                AND p.turn < r.turn AND regexp_matches(p.pn_on, '\d') AND regexp_matches(p.sn_on, '\d')
            QUALIFY row_number() OVER (PARTITION BY r.removal_id ORDER BY p.turn DESC) = 1),
        chains(removal_id, first_removal_id, depth) AS (
            SELECT removal_id, removal_id, 0::BIGINT FROM steps WHERE previous_removal_id IS NULL
            UNION ALL
            SELECT s.removal_id, first_removal_id, depth + 1
            FROM chains c JOIN steps s ON previous_removal_id = c.removal_id)
    SELECT removal_id, aircraft_id, previous_removal_id, first_removal_id, depth, days_fitted
    FROM steps JOIN chains USING (removal_id)"""

DOWNTIME_ROLLUP = f"""
    SELECT ['airline_month', 'airline', 'month', 'total'][grouping(airline, reference_month) + 1] AS level, airline,
        reference_month, count(*) AS events, count(DISTINCT aircraft_id) AS aircraft, {_sum_hours_sql()} AS downtime_hours,
        {_sum_hours_sql("chargeable")} AS chargeable_hours, avg(downtime_hours) FILTER (downtime_hours >= 0) AS mean_hours
    FROM downtime_events GROUP BY CUBE (airline, reference_month)"""

TOP_DOWNTIME_CHAPTERS = with_ctes(
    STEPS,
    """SELECT airline, ata_key, (row_number() OVER ranking)::INTEGER AS place, events, round(h, 2) AS downtime_hours,
        h / sum(h) OVER whole AS share, sum(h) OVER ranking / sum(h) OVER whole AS cumulative_share
    FROM (SELECT airline, ata_key, count(*) AS events, sum(downtime_hours) AS h FROM stored
        WHERE airline IS NOT NULL AND ata_key IS NOT NULL AND downtime_hours > 0 GROUP BY ALL)
    WINDOW whole AS (PARTITION BY airline), ranking AS (PARTITION BY airline ORDER BY round(h, 2) DESC, ata_key)
    QUALIFY place <= 10""",
)

CAUSE_SHARE_HOURS = """
    SELECT airline, reference_month, cause, count(*) FILTER (part > 0) AS events,
        sum(downtime_hours * part / 100) AS hours,
        avg(part) AS mean_share
    FROM (SELECT *, unnest(['other', 'parts', 'manufacturer', 'customer', 'supplier']) AS cause,
        unnest([pct_other, pct_parts, pct_manufacturer, pct_customer, pct_supplier]) AS part FROM downtime_events)
    WHERE reference_month IS NOT NULL AND downtime_hours >= 0 AND part IS NOT NULL GROUP BY ALL"""

FAIL_CODE_TREND = f"""
    WITH monthly AS (
        SELECT c.name, date_trunc('month', reference_month)::DATE AS reference_month, count(*) AS events,
            {_sum_hours_sql()} AS downtime_hours
        FROM (SELECT DISTINCT event_id, fail_code_id FROM event_fail_codes) JOIN fail_codes c USING (fail_code_id)
        JOIN downtime_events USING (event_id) WHERE reference_month IS NOT NULL GROUP BY 1, 2)
    SELECT m.*, sum(b.events)::BIGINT AS events_3m,
        m.events - coalesce(max(b.events) FILTER (date_diff('month', b.reference_month, m.reference_month) = 1), 0)
            AS change
    FROM monthly m JOIN monthly b ON m.name = b.name
        AND date_diff('month', b.reference_month, m.reference_month) BETWEEN 0 AND 2
    GROUP BY 1, 2, 3, 4"""

SUPPLIER_SCORECARD = f"""
    SELECT supplier_name, count(*) AS events, count(DISTINCT aircraft_id) AS aircraft, {_sum_hours_sql()} AS downtime_hours,
        {_sum_hours_sql("chargeable")} AS chargeable_hours, sum(greatest(downtime_hours, 0) / sharing) AS shared_hours,
        sum((SELECT count(*) FROM part_removals r WHERE r.event_id = s.event_id))::BIGINT AS removals
    FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS sharing
        FROM (SELECT DISTINCT event_id, supplier.name AS supplier_name
        FROM event_root_codes JOIN root_codes USING (root_code_id)
            WHERE supplier.name IS NOT NULL)) s
    JOIN downtime_events USING (event_id) GROUP BY 1"""

REMOVAL_RELIABILITY = rf"""
    WITH counted AS (
        SELECT * FROM part_removals SEMI JOIN downtime_events USING (event_id) WHERE regexp_matches(name, '\d')
        QUALIFY removal_id = min(removal_id) OVER (PARTITION BY event_id, name, sn_off))
    SELECT name AS part_number, count(*) AS removals, count(DISTINCT event_id) AS events,
        count(DISTINCT sn_off) FILTER (regexp_matches(sn_off, '\d')) AS units,
        count(DISTINCT sn_off) FILTER (regexp_matches(sn_off, '\d') AND unit_events >= 3) AS repeat_units,
        avg(pool::INTEGER) AS pool_share, avg(rspl::INTEGER) AS rspl_share,
        (SELECT {_sum_hours_sql()} FROM downtime_events WHERE event_id IN (SELECT event_id FROM counted WHERE name = r.name))
            AS downtime_hours
    FROM (SELECT *, count(DISTINCT event_id) OVER (PARTITION BY name, sn_off) AS unit_events FROM counted) r
    GROUP BY name"""

REVIEW_BACKLOG = f"""
    SELECT airline, reference_month, count(*) AS events, count(*) FILTER (waiting) AS unreviewed,
        count(*) FILTER (NOT has_fail) AS no_fail_code, count(*) FILTER (NOT has_root) AS no_root_code,
        count(*) FILTER (chargeable AND NOT (has_fail AND has_root)) AS chargeable_uncoded,
        {_sum_hours_sql("waiting")} AS unreviewed_hours, min(start_date) FILTER (waiting) AS oldest_unreviewed
    FROM (SELECT *, {non_blank("issue_status")} IS NULL AS waiting,
            EXISTS (FROM event_fail_codes WHERE event_id = e.event_id AND fail_code_id IS NOT NULL) AS has_fail,
            EXISTS (FROM event_root_codes WHERE event_id = e.event_id AND root_code_id IS NOT NULL) AS has_root
        FROM downtime_events e)
    GROUP BY 1, 2"""
