"""Explicit schemas for inputs that are not self-describing: streams, CSV files and JSON messages."""

LAB_ORDERS = """
    row_id bigint, task_id string, encounter_id string, patient_id string, dedupe_id string,
    lab_request_number string, long_request_number string, birth_date date, gender string,
    task_authored_on string, task_execution_start_date timestamp_ntz, date_sample_taken string,
    sample_code string, sample_type string, test_type string, test_code string,
    encounter_facility string, encounter_facility_id string, lab string, lab_id string,
    date_site_activated date, time_facility_to_shr int, task_status string, status_reason string,
    note string, result string, shr_lab_turn_around_time double, last_updated timestamp_ntz
"""

PROGRAMME_REPORTS = """
    row_id bigint, programme string, encounter_id string, facility_id string,
    event_date timestamp_ntz, last_updated timestamp_ntz,
    hts struct<
        person_id string, birthdate date, sex string, age_at_visit int, hts_number string, test_date date,
        htc_model string, test_purpose string, result string, approach string, test_type string,
        refered_service string, first_test_ever string, results_issued string, test_count int,
        client_profile string>,
    malaria struct<
        age int, sex string, complaints string, date_of_onset date, investigation string,
        investigation_results string, medication_given string>,
    sti struct<
        sti_number string, age int, sex string, birthdate date, client_profile string, complaints string,
        new_client string, sti_syndrome string, tested_for_syphilis string, syphilis_test_result string,
        treatment_given string, tested_for_hiv string, hiv_test_result string, condom_issued string>,
    viral_load struct<
        art_number string, laboratory_request_number string, age int, sex string, client_profile string,
        current_art_regimen string, date_of_art_initiation date, reason_for_viral_load_test string,
        date_of_viral_load_sample_collection date, type_of_viral_load_sample string, viral_load_results string,
        switched_to_third_line_regimen string, third_line_regimen string>,
    anc struct<
        anc_id string, reg_date date, first_anc_booking string, age_at_encounter int, parity_at_booking int,
        estimated_date_of_delivery date>,
    neonatal struct<
        date_and_time_of_birth timestamp_ntz, date_and_time_of_admission timestamp_ntz,
        date_and_time_of_discharge timestamp_ntz, birth_weight_g int, discharge_weight double, temperature double,
        type_of_birth string, baby_cried_straight_away string, danger_signs string, admission_reason string,
        discharge_diagnosis string, neonatal_outcome string, management_plan string>
"""

CHANGE_FEED = "seq bigint, site_id string, payload string"

# An HIV testing register row in a CDC message payload; `site_id` is on the message envelope.
HTS_CHANGE = """
    hts_id string, patient_id string, laboratory_investigation_id string, test_time timestamp_ntz,
    date_of_hiv_test date, hts_number string, hts_type string, purpose string, approach string, model string,
    entry_point string, client_already_positive int, client_already_on_art int, pregnant int, lactating int
"""

LAB_EXTRACT = """
    sample_id string, client_sample_id string, first_name string, middle_surname string, third_surname string,
    client_patient_id string, dob string, sex string, date_sampled string, date_of_dispatch string,
    result string, facility_id string
"""

FACILITY_REGISTRY = (
    "facility_id string, facility string, district string, province string"
)

SUBMISSION_LOG = "site_id string, submission_date string"

CLINIC_REQUEST_LIST = """
    person_investigation_id string, site_id string, laboratory_request_number string, date_sample_taken date
"""

WAREHOUSE_ORDER_LIST = "long_request_number string, task_status string"
