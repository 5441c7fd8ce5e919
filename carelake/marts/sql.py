"""DuckDB reference SQL that defines the expected result of each mart query in the tests."""

from carelake.sources.sql import VALID_TASK_ID_PREDICATE, extract_leading_date

LATEST_ORDER = "QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY last_updated DESC, row_id DESC) = 1"
_PENDING = "(SELECT * FROM lab_orders WHERE test_code = 'ILT0048' AND last_updated > TIMESTAMP '2025-02-18')"


def _latest_report_sql(
    programme: str, columns: str, cursor: str = "event_date", start: str = "1900-01-01"
) -> str:
    return f"""
        SELECT {columns} FROM programme_reports
        WHERE programme = '{programme}' AND {cursor} > TIMESTAMP '{start}' AND encounter_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY {cursor} DESC, row_id DESC) = 1
    """


def _history_sql(source_sql: str, columns: str, timestamp_columns: set[str]) -> str:
    def cast_to_text(name: str) -> str:
        text = (
            f"replace(strftime({name}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
            if name in timestamp_columns
            else f"{name}::TEXT"
        )
        return f"coalesce({text}, '')"

    hash_inputs = ", ".join(cast_to_text(name.strip()) for name in columns.split(","))
    return f"""
        SELECT sha256(concat_ws(chr(31), {hash_inputs})) AS record_hash, {columns}
        FROM ({source_sql}) WHERE dw_date_created > TIMESTAMP '1900-01-01'
        QUALIFY row_number() OVER (PARTITION BY record_hash ORDER BY row_id DESC) = 1
    """


def enriched_visits_sql(register_sql: str, extra_columns: str = "") -> str:
    """Return SQL that transforms testing-register rows into visit mart rows."""
    return f"""
        SELECT h.site_id, h.hts_number, h.test_time AS event_date, i.person_investigation_id, p.person_id, p.birthdate,
               p.sex, h.date_of_hiv_test, h.purpose AS reason_for_hiv_test, i.result AS hts_test_result,
               h.approach AS hts_approach, h.model AS hts_model, h.hts_type,
               ((strftime(h.test_time, '%Y%m%d%H%M%S')::BIGINT - strftime(p.birthdate, '%Y%m%d000000')::BIGINT)
                   // 10000000000)::INT AS age_at_visit {extra_columns}
        FROM ({register_sql}) h
        LEFT JOIN investigations i
               ON i.site_id = h.site_id AND i.person_investigation_id = h.laboratory_investigation_id
        LEFT JOIN persons p ON p.site_id = i.site_id AND p.person_id = i.person_id
    """


LAB_STATISTICS_MART = f"""
    SELECT task_id AS encounter_id, patient_id AS person_id, dedupe_id, task_authored_on AS event_date,
           task_authored_on AS shr_date, task_execution_start_date AS registration_date, lab_request_number,
           birth_date AS birthdate, gender, date_sample_taken, task_status AS lab_order_status, status_reason, note,
           sample_code, sample_type, replace(test_type, ')', '') AS test_type, test_code,
           encounter_facility AS facility_name, encounter_facility_id AS facility_id_code, lab, lab_id,
           result AS test_results, date_site_activated, time_facility_to_shr,
           try_cast(trunc(shr_lab_turn_around_time) AS INT) AS shr_lab_turn_around_time,
           last_updated AS dw_date_created
    FROM {_PENDING} WHERE {VALID_TASK_ID_PREDICATE} {LATEST_ORDER}
"""

FACILITY_LAB_ORDERS_MART = f"""
    SELECT task_id AS encounter_id, {extract_leading_date("task_authored_on")} AS event_date, dedupe_id, lab_request_number,
           birth_date AS birthdate, gender, event_date AS shr_date,
           task_execution_start_date::DATE AS registration_date,
           {extract_leading_date("date_sample_taken")} AS date_sample_taken, task_status AS lab_order_status, status_reason,
           note, sample_code, sample_type, replace(test_type, ')', '') AS test_type,
           encounter_facility_id AS facility_id_code, lab, result AS test_results, last_updated AS dw_date_created,
           patient_id AS person_id
    FROM lab_orders
    WHERE encounter_facility_id = 'HF010101' AND last_updated > TIMESTAMP '2025-01-01' AND {VALID_TASK_ID_PREDICATE}
    {LATEST_ORDER}
"""

LAB_HISTORY_MART = _history_sql(
    "SELECT *, last_updated AS dw_date_created FROM lab_orders",
    """lab_request_number, patient_id, task_id, encounter_id, dw_date_created, task_status, status_reason,
       task_execution_start_date, sample_code, test_type, test_code, task_authored_on, sample_type, date_sample_taken,
       result, dedupe_id, gender, birth_date, lab_id, encounter_facility, encounter_facility_id""",
    {"dw_date_created", "task_execution_start_date"},
)

ANTENATAL_MART = _history_sql(
    """SELECT row_id, encounter_id, facility_id AS facility_id_code, event_date, last_updated AS dw_date_created,
              anc.anc_id AS anc_number, anc.reg_date AS registration_date, anc.first_anc_booking AS first_time_booking,
              anc.age_at_encounter AS age, anc.parity_at_booking, anc.estimated_date_of_delivery AS edd
       FROM programme_reports WHERE programme = 'anc'""",
    """encounter_id, facility_id_code, event_date, dw_date_created, anc_number, registration_date, first_time_booking,
       age, parity_at_booking, edd""",
    {"event_date", "dw_date_created"},
)

HTS_REPORT_MART = _latest_report_sql(
    "hts",
    """encounter_id, event_date, facility_id AS facility_id_code, hts.person_id, hts.birthdate, hts.sex,
       hts.age_at_visit, hts.hts_number, hts.test_date AS date_of_hiv_test, hts.htc_model AS hts_model,
       hts.test_purpose AS reason_for_hiv_testing, hts.result AS hts_test_result, hts.approach AS hts_approach,
       hts.test_type AS hts_type, hts.refered_service AS entry_point, hts.first_test_ever AS first_test_ever_in_life,
       hts.results_issued AS received_hiv_test_results, hts.test_count AS number_of_hiv_tests_done, hts.client_profile,
       NULL::TEXT AS mobile_client, NULL::TEXT AS contact_of_index_case, NULL::TEXT AS dedupe_id""",
)

MALARIA_MART = _latest_report_sql(
    "malaria",
    """encounter_id, event_date, facility_id AS facility_id_code, malaria.age, malaria.sex,
       malaria.complaints AS complaint, malaria.date_of_onset, malaria.investigation,
       malaria.medication_given AS malaria_medications, malaria.investigation_results AS investigation_result,
       last_updated AS dw_date_created""",
)

STI_MART = _latest_report_sql(
    "sti",
    """encounter_id, event_date, facility_id AS facility_id_code, sti.sti_number, sti.age, sti.sex,
       sti.birthdate AS date_of_birth, sti.client_profile, sti.complaints AS presenting_complaints, sti.new_client,
       sti.sti_syndrome, sti.tested_for_syphilis, sti.syphilis_test_result, sti.treatment_given AS syphilis_treatment,
       sti.tested_for_hiv, sti.hiv_test_result, sti.condom_issued""",
)

VIRAL_LOAD_MART = _latest_report_sql(
    "viral_load",
    """encounter_id, event_date, facility_id AS facility_id_code, viral_load.art_number,
       viral_load.laboratory_request_number AS lab_request_number, viral_load.age, viral_load.sex,
       viral_load.client_profile, viral_load.current_art_regimen, viral_load.date_of_art_initiation,
       viral_load.reason_for_viral_load_test AS reason_for_viral_load_testing,
       viral_load.date_of_viral_load_sample_collection, viral_load.type_of_viral_load_sample,
       viral_load.viral_load_results, NULL::TEXT AS reason_for_hiv_drug_resistance_testing,
       viral_load.switched_to_third_line_regimen AS switched_to_3rd_line, viral_load.third_line_regimen""",
)

NEONATAL_MART = _latest_report_sql(
    "neonatal",
    "encounter_id, facility_id, event_date, last_updated, neonatal.*",
    "last_updated",
    "2025-02-18",
)

MART_DATABASE_DELIVERY = f"""
    SELECT encounter_id, event_date, facility_id_code, age, sex, date_of_birth, presenting_complaints,
           syphilis_test_result
    FROM ({STI_MART})
"""

HTS_VISIT_MART = enriched_visits_sql("""
    SELECT * FROM hts_tests WHERE test_time IS NOT NULL AND hts_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, hts_number ORDER BY test_time DESC, hts_id DESC) = 1
""")

VALIDATE_LAB_ORDERS = f"""
    SELECT row_id, task_id, encounter_facility_id, last_updated,
           if({VALID_TASK_ID_PREDICATE}, 'no_update_time', 'empty_key') AS reject_reason
    FROM lab_orders WHERE NOT ({VALID_TASK_ID_PREDICATE}) OR last_updated IS NULL
"""

PENDING_LOAD_STATS = f"""
    SELECT count(*) AS total_records, count(DISTINCT encounter_facility_id) AS total_facilities,
           count(DISTINCT patient_id) AS distinct_people, count(DISTINCT encounter_id) AS distinct_encounters,
           min(last_updated) AS first_update, max(last_updated) AS last_update,
           (count(*) + 9999) // 10000 AS total_batches
    FROM {_PENDING}
"""

EXACT_LOAD_VOLUMES = """
    SELECT lab, date_trunc('month', last_updated)::DATE AS update_month, count(*) AS total_records,
           count(DISTINCT patient_id) AS people, count(DISTINCT encounter_id) AS encounters,
           count(DISTINCT encounter_facility_id) AS facilities
    FROM lab_orders WHERE last_updated IS NOT NULL GROUP BY ALL
"""

MART_LOAD_AUDIT = f"""
    WITH judged AS (
        SELECT last_updated::DATE AS load_day, last_updated, {VALID_TASK_ID_PREDICATE} AS usable,
               row_number() OVER (PARTITION BY task_id ORDER BY last_updated) = 1 AS is_first
        FROM {_PENDING}
    ), per_day AS (
        SELECT load_day, count(*) FILTER (usable AND is_first) AS inserted,
               count(*) FILTER (usable AND NOT is_first) AS updated, count(*) FILTER (NOT usable) AS failed
        FROM judged GROUP BY load_day
    )
    SELECT load_day,
           coalesce((SELECT max(last_updated) FROM judged j WHERE usable AND j.load_day < d.load_day),
                    TIMESTAMP '2025-02-18') AS resume_mark,
           inserted, updated, failed,
           (SELECT count(*) FROM judged j WHERE usable AND is_first AND j.load_day <= d.load_day) AS mart_rows
    FROM per_day d
"""

EXTRACT_PAGES = """
    SELECT row_id, task_id, last_updated, earlier // 10000 + 1 AS page, (earlier % 10000 + 1)::INT AS page_position
    FROM (SELECT *, row_number() OVER (ORDER BY last_updated, row_id) - 1 AS earlier
          FROM lab_orders WHERE last_updated > TIMESTAMP '2025-02-18')
"""
