"""DuckDB reference SQL for the source queries, and SQL fragments shared with other packages."""

FACILITY_REGISTRY = """(
    SELECT trim(facility_id, ' ') AS code, facility, district, province FROM facilities WHERE facility_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no) = 1
)"""

VALID_TASK_ID_PREDICATE = "coalesce(task_id, '') NOT IN ('', 'nan')"

CSV_EXPORT_ROUND_TRIP = """
    SELECT row_id, task_id, lab_request_number, encounter_facility, encounter_facility_id, birth_date, note,
           shr_lab_turn_around_time, last_updated
    FROM lab_orders
"""


def extract_leading_date(column: str) -> str:
    """Return a SQL expression that parses the leading yyyy-MM-dd date of a string column."""
    return rf"CASE WHEN regexp_matches({column}, '^\d{{4}}-\d\d-\d\d') THEN try_cast({column}[:10] AS DATE) END"


def with_facility_location(query: str, join_key: str = "site_id") -> str:
    """Wrap a query to add facility, district and province by joining the registry on `join_key`."""
    return f"""
        SELECT placed.*, if(r.code IS NULL, '', r.facility) AS facility, if(r.code IS NULL, '', r.district) AS district,
               if(r.code IS NULL, '', r.province) AS province
        FROM ({query}) placed LEFT JOIN {FACILITY_REGISTRY} r ON r.code = placed.{join_key}
    """
