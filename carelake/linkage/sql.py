"""DuckDB SQL that states what each linkage query returns. The tests hold the queries to it."""

from carelake.sources.sql import with_facility_location
from carelake.surveillance.sql import FIRST_DIAGNOSES, LAB_REQUESTS

_DISTINCT_SAMPLES_SQL = """(
    SELECT * FROM lab_results QUALIFY line_no = min(line_no) OVER (PARTITION BY sample_id, client_patient_id)
)"""


def _normalize_key_sql(column: str) -> str:
    return rf"nullif(lower(regexp_replace({column}, '[^\pL\pN_]', '', 'g')), '')"


def _name(column: str) -> str:
    return rf"CASE WHEN NOT regexp_full_match({_normalize_key_sql(column)}, '\pN+|nan|missing') THEN {_normalize_key_sql(column)} END"


def _repair_date_sql(rows: str, text: str, name: str) -> str:
    """The rows with the date `name`, repaired from `text` one step at a time."""
    return rf"""(
        WITH parsed AS (
            SELECT *, contains({text}, '/') AS slashed,
                   CASE WHEN regexp_full_match({text}, '\d\d?/\d\d?/[^/]*') THEN string_split({text}, '/')
                        WHEN regexp_full_match({text}, '[^-/]*-\d\d?-\d\d?')
                        THEN list_reverse(string_split({text}, '-')) END AS dmy, dmy[3] AS typed
            FROM {rows}
        ), sized AS (
            SELECT *, CASE WHEN length(typed) >= 4 THEN typed[:4] WHEN typed[:2] = '19' THEN '1980'
                           WHEN typed[:2] = '20' THEN '2000' WHEN length(typed) = 3 THEN typed || '0'
                           WHEN length(typed) = 2 THEN '00' || typed ELSE '1980' END AS four
            FROM parsed
        ), rotated AS (
            SELECT *, CASE WHEN NOT regexp_full_match(four, '\d+') THEN '1980'
                           WHEN four[1] NOT IN ('1', '2') AND length(typed) <> 2 THEN four[2:] || four[1]
                           ELSE four END AS digits
            FROM sized
        ), dated AS (
            SELECT *, if(digits[:2] = '19' OR digits[3:] > '25', '19', '20') || digits[3:] AS repaired FROM rotated
        )
        SELECT * EXCLUDE (slashed, dmy, typed, four, digits, repaired),
               coalesce(try_cast(repaired || '-' || dmy[2] || '-' || dmy[1] AS DATE),
                        if(slashed, try_cast(repaired || '-' || dmy[1] || '-' || dmy[2] AS DATE), NULL)) AS {name}
        FROM dated
    )"""


def _repair_extract_dates_sql(rows: str) -> str:
    return _repair_date_sql(
        _repair_date_sql(rows, "dob", "birthdate"), "date_sampled", "sample_date"
    )


def _best_candidate_sql(pairs: str) -> str:
    return f"""
        SELECT line_no, site_id, person_id, count(*) OVER (PARTITION BY line_no) AS candidate_sites
        FROM (SELECT line_no, facility_id, site_id, min(person_id) AS person_id FROM {pairs}
              GROUP BY ALL HAVING count(DISTINCT person_id) = 1)
        QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY site_id IS DISTINCT FROM facility_id, site_id) = 1
    """


REPAIR_EXTRACT_DATES = f"SELECT line_no, birthdate, sample_date FROM {_repair_extract_dates_sql('lab_results')}"

CLEAN_LAB_EXTRACT = f"""
    SELECT line_no,
           sample_id || if(count(*) OVER (PARTITION BY sample_id) > 1,
                           '_' || row_number() OVER (PARTITION BY sample_id ORDER BY line_no), '') AS sample_id,
           {_normalize_key_sql("client_sample_id")} AS request_key, {_normalize_key_sql("client_patient_id")} AS art_key,
           {_name("first_name")} AS first_name, {_name("middle_surname")} AS middle_name,
           {_name("third_surname")} AS last_name, birthdate, sample_date, sex, date_of_dispatch, result, facility_id
    FROM {_repair_extract_dates_sql(_DISTINCT_SAMPLES_SQL)}
"""

LINK_BY_REQUEST = f"""
    SELECT line_no, site_id, min(person_id) AS person_id, min(person_investigation_id) AS person_investigation_id
    FROM {_DISTINCT_SAMPLES_SQL} JOIN ({LAB_REQUESTS})
      ON facility_id = site_id AND {_normalize_key_sql("client_sample_id")} = {_normalize_key_sql("laboratory_request_number")}
    GROUP BY ALL HAVING count(*) = 1 AND count(person_id) = 1
"""

LINK_BY_ART_NUMBER = _best_candidate_sql(
    f"{_DISTINCT_SAMPLES_SQL} JOIN art_records ON {_normalize_key_sql('client_patient_id')} = {_normalize_key_sql('art_number')}"
)

LINK_BY_DEMOGRAPHICS = _best_candidate_sql(f"""
    {_repair_date_sql(_DISTINCT_SAMPLES_SQL, "dob", "born")} s JOIN {_repair_date_sql("persons", "birthdate::TEXT", "born")} p
    ON s.born = p.born AND lower(s.sex) = lower(p.sex) AND {_name("first_name")} = {_name("firstname")}
       AND {_name("third_surname")} = {_name("lastname")}
""")

LINK_LAB_RESULTS = f"""
    SELECT line_no, tier, site_id, person_id, sample_date, date_of_dispatch AS dispatch_date, result
    FROM {_repair_date_sql(_DISTINCT_SAMPLES_SQL, "date_sampled", "sample_date")} LEFT JOIN (
        SELECT 1 AS tier, line_no, site_id, person_id FROM ({LINK_BY_REQUEST})
        UNION ALL SELECT 2, line_no, site_id, person_id FROM ({LINK_BY_ART_NUMBER})
        UNION ALL SELECT 3, line_no, site_id, person_id FROM ({LINK_BY_DEMOGRAPHICS})
    ) USING (line_no)
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY tier) = 1
"""

LINKAGE_STATS = with_facility_location(f"""
    SELECT *, by_request / positives AS request_rate, by_art_number / positives AS art_number_rate,
           by_demographics / positives AS demographics_rate
    FROM (
        SELECT site_id, positives, count(DISTINCT person_id) FILTER (tier = 1) AS by_request,
               count(DISTINCT person_id) FILTER (tier = 2) AS by_art_number,
               count(DISTINCT person_id) FILTER (tier = 3) AS by_demographics
        FROM (SELECT site_id, count(*) AS positives FROM ({FIRST_DIAGNOSES}) GROUP BY site_id)
        LEFT JOIN ({LINK_LAB_RESULTS}) USING (site_id) GROUP BY ALL
    )
""")

REPEATED_SAMPLE_IDS = """
    SELECT sample_id, count(*) AS lines, min(line_no) AS first_line,
           count(DISTINCT [client_patient_id]) = 1 AS same_client, count(DISTINCT [result]) = 1 AS same_result
    FROM lab_results WHERE sample_id IS NOT NULL GROUP BY sample_id HAVING count(*) > 1
"""

ART_NUMBER_AUDIT = f"""
    SELECT *, people = 1 AS unambiguous, count(*) OVER (PARTITION BY art_key) AS sites,
           EXISTS (FROM lab_results WHERE {_normalize_key_sql("client_patient_id")} = art_key) AS in_extract
    FROM (SELECT site_id, {_normalize_key_sql("art_number")} AS art_key, count(*) AS records, count(DISTINCT person_id) AS people
          FROM art_records WHERE art_key IS NOT NULL GROUP BY ALL)
"""

CASE_VIRAL_LOAD_HISTORY = f"""
    WITH measured AS (
        SELECT site_id, person_id, test_date AS taken, result, false AS linked, 0 AS line_no, person_investigation_id
        FROM investigations WHERE test = 'Viral Load' AND test_date IS NOT NULL
        UNION ALL
        SELECT site_id, person_id, sample_date, result, true, line_no, '' FROM ({LINK_LAB_RESULTS})
        WHERE sample_date IS NOT NULL
    )
    SELECT site_id, person_id, event_date::DATE AS diagnosed_on,
           count(DISTINCT taken) FILTER (NOT linked) AS clinic_days,
           count(DISTINCT taken) - count(DISTINCT taken) FILTER (NOT linked) AS added_days,
           max(taken) FILTER (result IS NOT NULL) AS last_date,
           last(result ORDER BY taken, linked, line_no, person_investigation_id) FILTER (result IS NOT NULL)
               AS last_result
    FROM ({FIRST_DIAGNOSES}) LEFT JOIN measured USING (site_id, person_id) GROUP BY ALL
"""
