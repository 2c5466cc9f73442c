"""DuckDB SQL equivalents of the file discovery queries."""

from groundtime.sqltext import feed_from_path, month_from_path, with_ctes

_FILE_KEY = r"translate(source_file, '\ø@', '/oa')"

STEPS = {
    "scanned_files": f"""
        SELECT source_file, {feed_from_path("source_file")} AS feed, {month_from_path("source_file")} AS reference_month,
            octet_length(content) AS size_bytes
        FROM drop_files
        WHERE starts_with(upper(string_split(source_file, '/')[-1]), 'OOS_DATA')
            AND {month_from_path("source_file")} BETWEEN DATE '2022-03-01' AND DATE '2024-01-15'""",
    "listed_files": """
        SELECT source_file,
            CASE WHEN r.source_file IS NULL THEN 'scan'
                WHEN s.source_file IS NULL THEN 'retry' ELSE 'both' END AS origin,
            source_file IN (SELECT source_file FROM drop_files) AS present, coalesce(errors, 0) AS open_errors
        FROM scanned_files s
        FULL JOIN (SELECT source_file, count(DISTINCT "error") AS errors FROM run_ledger WHERE kind = 'reject'
        GROUP BY 1) r
            USING (source_file)""",
}

MONTHLY_FILE_SCAN = with_ctes(STEPS, "SELECT * FROM scanned_files")

SKIPPED_FILES = with_ctes(
    STEPS,
    f"""SELECT source_file, {feed_from_path("source_file")} AS feed, delivered_at,
        CASE WHEN NOT regexp_matches(source_file, '(?i)(^|/)OOS_DATA[^/]*$') THEN 'other_name'
            WHEN {month_from_path("source_file")} IS NULL THEN 'no_month'
            WHEN {month_from_path("source_file")} < DATE '2022-03-01' THEN 'too_old' ELSE 'too_new' END AS reason
    FROM drop_files ANTI JOIN scanned_files USING (source_file)""",
)

RETRY_FAILED_FILES = with_ctes(STEPS, "SELECT * FROM listed_files")

UNPROCESSED_FILES = with_ctes(
    STEPS,
    f"""SELECT source_file, {_FILE_KEY} AS file_key, feed, reference_month FROM scanned_files
    WHERE {_FILE_KEY} NOT IN (SELECT {_FILE_KEY} FROM run_ledger WHERE kind = 'history')""",
)
