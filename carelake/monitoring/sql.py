"""DuckDB SQL that states what each monitoring query returns. The tests hold the queries to it."""

from carelake.marts.sql import LATEST_ORDER
from carelake.sources.sql import (
    FACILITY_REGISTRY,
    VALID_TASK_ID_PREDICATE,
    extract_leading_date,
)

LISTED_COLUMNS_SQL = """lab_request_number, task_authored_on, encounter_facility, encounter_facility_id, task_status,
            date_sample_taken"""

MONITORED_ORDERS = f"""(
    SELECT DISTINCT {LISTED_COLUMNS_SQL}, {extract_leading_date("task_authored_on")} AS order_day FROM lab_orders
    WHERE lab = 'CENTRAL' AND contains(test_type, 'Viral Load') AND order_day IS NOT NULL
)"""

_REQUESTS = """(
    SELECT person_investigation_id, site_id, request.laboratory_request_number, request.date_sample_taken
    FROM investigations WHERE request IS NOT NULL
)"""

_SUBMISSIONS = rf"""(
    SELECT site_id, coalesce({extract_leading_date("submission_date")},
        try_strptime(regexp_extract(submission_date, '^\d\d/\d\d/\d{{4}}'), '%m/%d/%Y')::DATE) AS sent
    FROM backup_submissions WHERE site_id IS NOT NULL AND month(sent) IN (7, 8, 9)
)"""

FACILITY_ACTIVITY = f"""
    SELECT code AS facility_id, coalesce(facility, code) AS facility_name,
           count(DISTINCT lab_request_number) FILTER (order_day = DATE '2025-09-16') AS orders_today,
           count(DISTINCT lab_request_number) FILTER (order_day >= DATE '2025-02-18') AS total_orders,
           max(task_authored_on) AS last_request
    FROM {FACILITY_REGISTRY} LEFT JOIN {MONITORED_ORDERS} ON encounter_facility_id = code GROUP BY ALL
"""

FACILITY_STATUSES = f"""
    SELECT code AS facility_id, task_status, count(DISTINCT lab_request_number) AS order_count,
           count(order_day) = 0 AS no_orders
    FROM {FACILITY_REGISTRY} LEFT JOIN {MONITORED_ORDERS}
      ON encounter_facility_id = code AND order_day BETWEEN DATE '2025-09-09' AND DATE '2025-09-16'
    GROUP BY ALL
"""

ORDER_LISTING = f"""
    SELECT {LISTED_COLUMNS_SQL} FROM {MONITORED_ORDERS} JOIN {FACILITY_REGISTRY} ON encounter_facility_id = code
    WHERE order_day BETWEEN DATE '2025-09-09' AND DATE '2025-09-16'
"""

DAILY_ORDER_REPORT = f"""
    SELECT code AS facility_id, DATE '2025-09-16' AS report_day, count(order_day) AS order_rows,
           count(order_day) > 0 AS has_orders
    FROM {FACILITY_REGISTRY} LEFT JOIN {MONITORED_ORDERS} ON encounter_facility_id = code AND order_day = DATE '2025-09-16'
    GROUP BY code
"""

RECONCILE_ORDERS = f"""
    SELECT person_investigation_id, task_status, site_id, laboratory_request_number, date_sample_taken,
           if(long_request_number IS NULL, 'No Match', 'Match') AS match_status
    FROM {_REQUESTS} LEFT JOIN (SELECT DISTINCT long_request_number, task_status FROM lab_orders)
      ON long_request_number = nullif(laboratory_request_number, '')
"""

UNREQUESTED_ORDERS = f"""
    SELECT encounter_facility_id AS facility_id, long_request_number AS laboratory_request_number,
           count(*) AS versions, max(last_updated) AS last_updated
    FROM lab_orders ANTI JOIN {_REQUESTS} r ON r.laboratory_request_number = nullif(long_request_number, '')
    WHERE encounter_facility_id IS NOT NULL AND long_request_number IS NOT NULL GROUP BY ALL
"""

RECONCILE_SUMMARY = f"""
    WITH sides AS (
        SELECT site_id AS facility_id, true AS clinic, date_sample_taken = DATE '2025-09-16' AS on_day,
               EXISTS (FROM lab_orders WHERE long_request_number = nullif(r.laboratory_request_number, '')) AS found
        FROM {_REQUESTS} r
        UNION ALL
        SELECT encounter_facility_id, false, on_day,
               EXISTS (FROM {_REQUESTS} WHERE laboratory_request_number = nullif(w.long_request_number, ''))
        FROM (SELECT encounter_facility_id, long_request_number,
                     bool_or(starts_with(date_sample_taken, '2025-09-16')) AS on_day
              FROM lab_orders WHERE encounter_facility_id IS NOT NULL AND long_request_number IS NOT NULL
              GROUP BY ALL) w
    )
    SELECT facility_id, count(*) FILTER (clinic) AS clinic_requests,
           count(*) FILTER (clinic AND NOT found) AS clinic_unmatched,
           count(*) FILTER (clinic AND on_day) AS clinic_on_day, count(*) FILTER (NOT clinic) AS warehouse_orders,
           count(*) FILTER (NOT clinic AND NOT found) AS warehouse_unmatched,
           count(*) FILTER (NOT clinic AND on_day) AS warehouse_on_day
    FROM sides GROUP BY facility_id
"""

SUBMISSION_COMPLIANCE = f"""
    SELECT site_id, bool_or(month(sent) = 7)::INT AS july, bool_or(month(sent) = 8)::INT AS august,
           bool_or(month(sent) = 9)::INT AS september, facility, district, province
    FROM {_SUBMISSIONS} JOIN {FACILITY_REGISTRY} ON code = site_id WHERE day(sent) >= 25 GROUP BY ALL
"""

SUBMISSION_MONTHS = f"""
    SELECT site_id, year(sent)::INT AS submission_year, month(sent)::INT AS submission_month,
           max(day(sent))::INT AS last_day, (max(day(sent)) >= 25)::INT AS on_time, count(*) AS submissions,
           count(*) > 1 AS repeated
    FROM {_SUBMISSIONS} GROUP BY ALL
"""

SITE_DUMP_INVENTORY = """
    WITH listed AS (
        SELECT file_path, coalesce(max(size_bytes), 0) AS size_bytes, split_part(file_path, '/', -1) AS file_name
        FROM backup_submissions WHERE file_path IS NOT NULL GROUP BY file_path
    )
    SELECT file_path, size_bytes, round_even(size_bytes / 2 ** 30, 2) AS size_gib, size_bytes <= 0 AS corrupt,
           (SELECT round_even(sum(size_bytes) / 2 ** 30, 2) FROM listed) AS folder_gib
    FROM listed WHERE file_name LIKE '%.sql' AND file_name NOT LIKE 'modified%'
"""

TURNAROUND_BY_PROVINCE = f"""
    WITH latest AS (
        SELECT *, CASE WHEN task_status = 'completed' AND isfinite(shr_lab_turn_around_time)
                       THEN shr_lab_turn_around_time END AS taken
        FROM lab_orders WHERE last_updated IS NOT NULL AND {VALID_TASK_ID_PREDICATE} {LATEST_ORDER}
    )
    SELECT coalesce(province, '') AS province, lab, count(*) AS total_orders,
           count(*) FILTER (task_status = 'completed') AS completed, avg(taken) AS mean_hours,
           median(taken) AS median_hours
    FROM latest LEFT JOIN {FACILITY_REGISTRY} ON code = encounter_facility_id GROUP BY 1, 2
"""
