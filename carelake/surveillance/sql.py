"""DuckDB SQL that states what each surveillance query returns. The tests hold the queries to it."""

from carelake.sources.sql import with_facility_location

_RISK_QUESTIONS = {
    "incarcerated": "Been incarcerated into jail",
    "exchanged_sex": "Exchanged sex for  money/material goods",
    "sti_history": "History of an STI",
    "injected_drugs": "Injected recreational drugs",
    "transfusions": "Received blood transfusions",
    "unprotected_sex": "Unprotected sex without a condom",
}
_FIRST_RESPONSES = ", ".join(
    f"[a.response_type FOR a IN v.sexual_history.answers IF a.question = '{text}'][1] AS {name}"
    for name, text in _RISK_QUESTIONS.items()
)
_ALL_RESPONSES = ", ".join(
    f"string_agg(e.response_type, ' ' ORDER BY nth) FILTER (e.question = '{text}') AS {name}"
    for name, text in _RISK_QUESTIONS.items()
)
_HIV_TESTS = (
    "(SELECT * FROM investigations WHERE upper(test) IN ('HIV', 'HIV DNA PCR'))"
)

TEST_JOIN_CONDITION = "i.site_id = h.site_id AND i.person_investigation_id = h.laboratory_investigation_id"


def _unnest_entries(table: str, column: str) -> str:
    """A table's rows, once for each entry `e` of a list column, with its position `nth`."""
    return f"(SELECT *, unnest({column}) AS e, generate_subscripts({column}, 1) AS nth FROM {table})"


def _select_first_entry(table: str, key: str, column: str, order: str) -> str:
    return f"""(
        SELECT {key}, e FROM {_unnest_entries(table, column)}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1
    )"""


def _build_events_query(source: str, time: str, columns: str, order: str) -> str:
    return with_facility_location(f"""
        SELECT site_id, person_id, {time} AS event_date, {columns} FROM {source}
        QUALIFY row_number() OVER (PARTITION BY site_id, person_id, event_date ORDER BY {order}) = 1
    """)


def _flag_to_yes_no(flag: str) -> str:
    return f"CASE {flag} WHEN 1 THEN 'YES' WHEN 0 THEN 'NO' END"


_FIRST_STATUS = _select_first_entry(
    "art_records", "art_id", "statuses", "e.status_date NULLS FIRST, nth"
)

FIRST_DIAGNOSES = f"""
    SELECT site_id, person_id, source, event_date, hts_id FROM (
        (SELECT 1 AS choice, h.site_id, i.person_id, 'hts' AS source, h.test_time AS event_date, h.hts_id
         FROM hts_tests h JOIN investigations i ON {TEST_JOIN_CONDITION}
         WHERE h.purpose <> 'Retesting for ART initiation' AND i.result = 'POSITIVE'
         QUALIFY row_number() OVER (PARTITION BY h.site_id, i.person_id ORDER BY test_time NULLS FIRST, hts_id) = 1)
        UNION ALL
        SELECT 2, site_id, person_id, 'cbs', notifications[1].date_of_hiv_test, NULL FROM persons
        UNION ALL
        (SELECT 3, site_id, person_id, 'ART', date_of_hiv_test, NULL FROM art_records
         QUALIFY row_number() OVER (PARTITION BY site_id, person_id ORDER BY art_id) = 1)
    )
    WHERE person_id IS NOT NULL AND event_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, person_id ORDER BY choice) = 1
"""

FIRST_POSITIVES = with_facility_location(FIRST_DIAGNOSES)

POSITIVE_PROFILE = f"""
    WITH kits AS (
        SELECT person_investigation_id, list(e.result ORDER BY e.run_time NULLS FIRST, nth) AS results
        FROM {_unnest_entries("investigations", "runs")} GROUP BY ALL
    )
    SELECT d.site_id, d.person_id, d.source, d.event_date, h.hts_number, h.purpose, h.entry_point,
           {_flag_to_yes_no("h.client_already_positive")} AS client_already_positive, {_flag_to_yes_no("h.pregnant")} AS pregnant,
           results[1] AS test_one, results[2] AS test_two, results[3] AS test_three,
           {_flag_to_yes_no("v.sexual_history.sexually_active")} AS sexually_active, {_FIRST_RESPONSES}
    FROM ({FIRST_DIAGNOSES}) d
    LEFT JOIN hts_tests h ON h.hts_id = d.hts_id
    LEFT JOIN kits ON kits.person_investigation_id = h.laboratory_investigation_id
    LEFT JOIN visits v ON v.patient_id = h.patient_id AND v.site_id = d.site_id AND v.person_id = d.person_id
"""

NEGATIVE_TESTS = with_facility_location(f"""
    WITH negative AS (
        SELECT * FROM investigations WHERE test = 'HIV' AND result IN ('Negative', 'NEGATIVE', 'NEG', 'Neg')
    ), recorded AS (
        SELECT 'hts' AS source, hts_id AS source_id, h.site_id, i.person_id, test_time AS event_date
        FROM hts_tests h JOIN negative i ON {TEST_JOIN_CONDITION}
        UNION ALL
        SELECT 'HTS Screening', patient_id, site_id, person_id, hts_screening.date_last_tested
        FROM visits WHERE hts_screening.result IN ('Negative', 'NEGATIVE', 'NEG', 'Neg')
    )
    SELECT * FROM recorded
    UNION ALL
    SELECT 'Investigation', person_investigation_id, site_id, person_id, test_date
    FROM negative ANTI JOIN recorded USING (site_id, person_id)
""")

KIT_RUNS_WITH_FINAL_RESULT = f"""
    SELECT person_investigation_id, nth::INT AS run_no, site_id, person_id, test, e.run_time, e.result AS run_result,
           result AS final_result
    FROM {_unnest_entries("investigations", "runs")}
"""

SEXUAL_HISTORY_WIDE = f"""
    SELECT patient_id, site_id, person_id, {_ALL_RESPONSES}
    FROM {_unnest_entries("visits", "sexual_history.answers")} GROUP BY ALL
"""

DEMOGRAPHICS = with_facility_location(f"""
    SELECT person_id, site_id, firstname, lastname, birthdate, sex, self_identified_gender, marital, education,
           occupation, street, town, i.e.id_type, i.e.id_number, phones[1] AS phone, c.e.client_profile,
           c.e.profile_date
    FROM persons
    LEFT JOIN {_select_first_entry("persons", "person_id", "identifications", "e.id_number NULLS LAST, nth")} i
        USING (person_id)
    LEFT JOIN {_select_first_entry("persons", "person_id", "client_profiles", "e.profile_date DESC NULLS FIRST, nth DESC")} c
        USING (person_id)
""")

LAB_REQUESTS = """
    SELECT person_investigation_id, art_id, site_id, person_id, firstname, lastname, birthdate, sex,
           request.laboratory_request_number, request.request_reason, request.laboratory, request.date_sample_taken,
           result, request.result_date, art_number
    FROM investigations LEFT JOIN art_records USING (site_id, person_id) LEFT JOIN persons USING (site_id, person_id)
    WHERE request IS NOT NULL
"""

SITE_LAST_ACTIVITY = with_facility_location(
    """
    SELECT site_id, visit_time AS last_activity, facility_id FROM visits WHERE visit_time <= TIMESTAMP '2025-10-01'
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY visit_time DESC, patient_id DESC) = 1
    """,
    "facility_id",
)

INFANT_TO_MOTHER = f"""
    WITH infants AS (
        SELECT site_id, person_id AS baby_id, min(test_date) AS baby_test_date
        FROM persons JOIN {_HIV_TESTS} USING (site_id, person_id)
        WHERE lower(result) = 'positive' AND test_date - birthdate <= 730 GROUP BY ALL
    ), routes AS (
        SELECT 'birth' AS route, b.*, min(m.person_id) AS mother_id
        FROM infants b LEFT JOIN {_unnest_entries("persons", "live_births")} m
          ON m.site_id = b.site_id AND m.e.baby_id = b.baby_id
        GROUP BY ALL
        UNION ALL
        SELECT 'relation', b.*, min(m.person_id)
        FROM infants b JOIN {_unnest_entries("persons", "relationships")} m
          ON m.site_id = b.site_id AND m.e.member_id = b.baby_id AND upper(m.e.relation) = 'CHILD'
        GROUP BY ALL
    )
    SELECT route, baby_id, t.person_investigation_id AS mother_test_id, a.art_id AS mother_art_id, r.site_id,
           baby_test_date, mother_id, t.test_date AS mother_test_date, t.result AS mother_result,
           a.date_of_hiv_test AS art_test_date
    FROM routes r
    LEFT JOIN {_HIV_TESTS} t ON t.site_id = r.site_id AND t.person_id = r.mother_id
    LEFT JOIN art_records a ON a.site_id = r.site_id AND a.person_id = r.mother_id
"""

MOTHER_TO_INFANT = f"""
    WITH mothers AS (
        SELECT p.person_id AS mother_id, p.site_id, h.test_time AS mother_test_time, p.live_births[1] AS live,
               p.still_births[1] AS still, [r FOR r IN p.relationships IF upper(r.relation) = 'CHILD'] AS children
        FROM hts_tests h JOIN {_HIV_TESTS} i ON {TEST_JOIN_CONDITION}
        JOIN persons p ON p.site_id = i.site_id AND p.person_id = i.person_id
        WHERE lower(i.result) = 'positive' AND (h.pregnant = 1 OR h.lactating = 1)
        QUALIFY row_number() OVER (PARTITION BY p.person_id ORDER BY i.test_date NULLS FIRST, h.hts_id) = 1
    )
    SELECT mother_id, 'live_birth' AS route, m.site_id, mother_test_time, b.person_id AS baby_id, b.sex AS baby_sex,
           b.birthdate AS baby_birthdate, if(b.sex IS NULL, '', 'Alive') AS delivery_status, live.delivery_mode,
           live.weight, NULL::TEXT AS baby_result
    FROM mothers m LEFT JOIN persons b ON b.site_id = m.site_id AND b.person_id = m.live.baby_id
    UNION ALL
    SELECT mother_id, 'still_birth', site_id, mother_test_time, NULL, still.sex, still.birth_time::DATE,
           if(still.sex IS NULL, '', 'Still Birth'), still.delivery_mode, still.weight, NULL
    FROM mothers
    UNION ALL
    SELECT mother_id, 'relation', m.site_id, mother_test_time, b.person_id, b.sex, b.birthdate, NULL, NULL, NULL,
           (SELECT result FROM {_HIV_TESTS} t WHERE t.site_id = b.site_id AND t.person_id = b.person_id
            ORDER BY test_date NULLS FIRST, person_investigation_id LIMIT 1)
    FROM mothers m LEFT JOIN persons b ON b.site_id = m.site_id AND b.person_id = m.children[1].member_id
    WHERE len(children) > 0
"""

ART_ENROLMENTS = _build_events_query(
    f"art_records LEFT JOIN {_FIRST_STATUS} USING (art_id)",
    "start_date",
    """art_id, art_number, art_cohort_number, date_enrolled, e.status_date AS initiation_date, e.regimen,
       e.art_initiation_category""",
    "art_id DESC",
)

ART_STATUS_EVENTS = _build_events_query(
    _unnest_entries("art_records", "statuses"),
    "e.status_date",
    "art_id, e.regimen, e.state, e.art_initiation_category",
    "art_id DESC, nth DESC",
)

WHO_STAGE_EVENTS = _build_events_query(
    _unnest_entries("art_records", "who_stages"),
    "e.stage_date",
    "art_id, e.stage, e.follow_up_status",
    "art_id DESC, nth DESC",
)

TRANSFER_EVENTS = _build_events_query(
    _unnest_entries("art_records", "transfers"),
    "e.transfer_out_date",
    "art_id, e.transfer_reason, e.transfer_facility_id",
    "art_id DESC, nth DESC",
)

ART_VISIT_EVENTS = _build_events_query(
    "visits WHERE art_visit IS NOT NULL",
    "visit_time",
    """art_visit.visit_type,
       CASE art_visit.tb_status WHEN 'Presumptive-if there are signs' THEN 'Suspect or Presumptive'
            WHEN 'Screened and has no signs' THEN 'Screened with no signs' WHEN 'Tb status not assesssed' THEN ''
            ELSE art_visit.tb_status END AS tb_status,
       art_visit.family_planning_status, art_visit.lactating_status""",
    "patient_id DESC",
)

TB_SCREENING_EVENTS = _build_events_query(
    "visits WHERE tb_screening IS NOT NULL",
    "visit_time",
    """CASE tb_screening.presumptive WHEN 1 THEN 'Suspect or Presumptive' WHEN 0 THEN 'Screened with no signs' END
       AS tb_screened""",
    "patient_id DESC",
)

NOTIFICATION_EVENTS = _build_events_query(
    _unnest_entries("persons", "notifications"),
    "e.notified_date",
    "'Yes' AS notified, e.been_on_prep",
    "nth DESC",
)

TB_TREATMENT_EVENTS = _build_events_query(
    _unnest_entries("persons", "tb_treatments"),
    "e.start_date",
    "e.type_of_tb, e.tb_disease_site, e.tb_disease_type, e.outcome",
    "nth DESC",
)

LAB_TEST_EVENTS = with_facility_location("""
    SELECT test, site_id, person_id, test_date AS event_date, person_investigation_id, result,
           if(test = 'HIV-1 Rapid Recency', NULL, 'TRUE') AS sample_submitted, sample_submitted AS result_issued
    FROM investigations WHERE test IN ('Viral Load', 'CD4 Count', 'HIV-1 Rapid Recency')
    WINDOW same_day AS (PARTITION BY test, site_id, person_id, test_date)
    QUALIFY if(test = 'HIV-1 Rapid Recency',
               row_number() OVER (same_day ORDER BY result NULLS LAST, person_investigation_id),
               row_number() OVER (same_day ORDER BY person_investigation_id DESC)) = 1
""")

TB_SCREENING_COHORT = f"""
    SELECT a.site_id, a.art_id, a.person_id, a.art_number, a.date_of_hiv_test, a.date_enrolled, p.birthdate, p.sex,
           c.e.client_profile, v.patient_id, v.visit_time::DATE AS visit_date, v.weight, v.back_captured,
           v.art_visit.lactating_status, f.e.status_date AS initiation_date, f.e.state AS initiation_state,
           CASE v.tb_screening.presumptive WHEN 1 THEN 'Presumptive' WHEN 0 THEN 'Not Presumptive' END AS tb_screen,
           w.e.stage AS who_stage, t.e.status AS tpt_status
    FROM art_records a
    LEFT JOIN persons p ON p.site_id = a.site_id AND p.person_id = a.person_id
    LEFT JOIN {_unnest_entries("persons", "client_profiles")} c ON c.person_id = p.person_id
    LEFT JOIN visits v ON v.site_id = a.site_id AND v.art_visit.art_id = a.art_id
    LEFT JOIN {_FIRST_STATUS} f ON f.art_id = a.art_id
    LEFT JOIN {_unnest_entries("art_records", "who_stages")} w ON w.art_id = a.art_id AND w.e.stage_date = v.visit_time::DATE
    LEFT JOIN {_unnest_entries("art_records", "tpt_entries")} t ON t.art_id = a.art_id AND t.e.tpt_date = v.visit_time::DATE
"""

TB_LAM_TESTS = """
    SELECT person_investigation_id, site_id, person_id, test_date, result FROM investigations WHERE test ILIKE 'TB LAM'
"""

TPT_INELIGIBILITY_REASONS = """
    SELECT patient_id, site_id, person_id, form.eligible,
           CASE WHEN form.eligible IS DISTINCT FROM 'No' THEN ''
                WHEN form.tb_signs = 'Yes' THEN 'Sign and symptoms of active tb'
                WHEN form.on_tb_treatment = 'Yes' THEN 'Patient currently on tb treatment'
                WHEN form.recent_tpt = 'Yes' THEN 'Completed ipt in the last three years'
                WHEN form.liver_disease = 'Yes' THEN 'Signs of active liver disease'
                WHEN form.heavy_alcohol = 'Yes' THEN 'Heavy alcohol use'
                WHEN form.neuropathy = 'Yes' THEN 'Severe peripheral neuropathy' END AS reason
    FROM (SELECT *, tpt_screening AS form FROM visits WHERE tpt_screening IS NOT NULL)
"""
