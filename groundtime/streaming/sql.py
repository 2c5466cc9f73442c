"""DuckDB reference queries for the streaming output tables after all input has been processed."""

from groundtime.feeds import sql as feeds
from groundtime.review import sql as review
from groundtime.schemas import WRITABLE_FIELDS
from groundtime.sqltext import ata_key, trimmed, with_ctes

STREAM_REVIEW_UPLOADS = with_ctes(
    review.STEPS,
    f"""SELECT event_id, count(*) OVER (PARTITION BY event_id) AS uploads, {", ".join(WRITABLE_FIELDS)}
    FROM event_steps WHERE source_file IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY uploaded_at DESC, source_file DESC) = 1""",
)

STREAM_INTERRUPTION_BACKFILL = with_ctes(
    feeds.STEPS,
    rf"""SELECT event_id, min(i.problem_id) AS problem_id, count(DISTINCT i.problem_id) AS matches
    FROM scoped_problems i JOIN interruptions r USING (problem_id)
    JOIN downtime_events e ON e.airline = r.airline_name AND e.start_date = i.event_date
        AND {trimmed("e.registration")} = i.registration AND {ata_key("e.ata_chapter")} = i.ata_key
    WHERE NOT regexp_full_match(coalesce(e.problem_id, ''), '\d+(\.0+)?') GROUP BY event_id""",
)

STREAM_DOWNTIME_TOTALS = """
    SELECT airline, date_trunc('month', start_date)::DATE AS start_month, count(*) AS events,
        count(*) FILTER (reference_month > date_trunc('month', start_date)) AS late_events,
        coalesce(sum(downtime_hours) FILTER (downtime_hours >= 0), 0) AS downtime_hours,
        max(downtime_hours) FILTER (downtime_hours >= 0) AS longest_hours
    FROM downtime_events WHERE start_date IS NOT NULL GROUP BY 1, 2"""
