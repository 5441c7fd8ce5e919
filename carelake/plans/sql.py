"""DuckDB SQL that states what each multi-step query returns. The tests hold the queries to it."""

from carelake.sources.sql import with_facility_location
from carelake.surveillance.sql import FIRST_DIAGNOSES, TEST_JOIN_CONDITION

SQL_OVER_SITE_TABLES = f"""
    SELECT hts_id, h.site_id, person_id, test_time, purpose,
           count(*) OVER (PARTITION BY h.site_id, person_id, test_time) AS tied_rows
    FROM hts_tests h JOIN investigations i ON {TEST_JOIN_CONDITION}
    WHERE result = 'POSITIVE' AND person_id IS NOT NULL AND test_time IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY h.site_id, person_id ORDER BY test_time) = 1
"""

SURVEILLANCE_EXTRACT_RUN = with_facility_location(f"""
    SELECT site_id,
           CASE WHEN usable_dumps = 0 THEN 'corrupt' WHEN last_activity IS NULL THEN 'empty'
                WHEN diagnosed IS NULL THEN 'no positives' ELSE 'completed' END AS status,
           last_activity, if(status = 'completed', coalesce(registered, 0), 0) AS people,
           if(status = 'completed', diagnosed, 0) AS positives
    FROM (SELECT site_id, count(*) AS registered FROM persons GROUP BY ALL)
    FULL JOIN (SELECT site_id, max(visit_time) FILTER (visit_time <= TIMESTAMP '2025-10-01') AS last_activity
               FROM visits GROUP BY ALL) USING (site_id)
    FULL JOIN (SELECT site_id, count(*) FILTER (size_bytes > 0) AS usable_dumps
               FROM backup_submissions WHERE site_id IS NOT NULL GROUP BY ALL) USING (site_id)
    LEFT JOIN (SELECT site_id, count(*) AS diagnosed FROM ({FIRST_DIAGNOSES}) GROUP BY ALL) USING (site_id)
""")
