"""Hand-written test cases. All people and test results are synthetic."""

from datetime import date, datetime, timedelta

from carelake.surveillance import diagnoses, events, families, people
from tests.support import assert_rows

DAY = date(2024, 1, 1)
NOON = datetime(2024, 1, 1, 12)
LATER_DATE = date(2024, 6, 1)


def _make_investigation(
    investigation_id: str, person_id: str | None, result: str = "POSITIVE", **overrides
) -> dict:
    return {
        "person_investigation_id": investigation_id,
        "person_id": person_id,
        "test": "HIV",
        "result": result,
        **overrides,
    }


def _make_hts_record(record_id: str, **overrides) -> dict:
    return {
        "hts_id": record_id,
        "laboratory_investigation_id": record_id,
        "purpose": "Diagnosis",
        "test_time": NOON,
        **overrides,
    }


def test_first_diagnosis_falls_back_to_next_source_when_date_is_null(clinic):
    tables = clinic(
        investigations=[
            _make_investigation("1", "undated"),
            _make_investigation("2", "undated"),
            _make_investigation("3", "tested"),
            _make_investigation("4", "retested"),
        ],
        hts_tests=[
            _make_hts_record("1", test_time=None),
            _make_hts_record("2"),
            _make_hts_record("3"),
            _make_hts_record("4", purpose="Retesting for ART initiation"),
        ],
        persons=[
            {
                "person_id": "undated",
                "notifications": [
                    {"date_of_hiv_test": LATER_DATE},
                    {"date_of_hiv_test": DAY},
                ],
            },
            {
                "person_id": "unknown",
                "notifications": [None, {"date_of_hiv_test": DAY}],
            },
        ],
        art_records=[
            {"art_id": person_id, "person_id": person_id, "date_of_hiv_test": DAY}
            for person_id in ("tested", "retested")
        ],
    )
    expected = [
        ("undated", "cbs", datetime(2024, 6, 1)),
        ("tested", "hts", NOON),
        ("retested", "ART", datetime(2024, 1, 1)),
    ]
    assert_rows(
        diagnoses.get_first_diagnoses(tables), "person_id source event_date", *expected
    )


def test_diagnosis_profile_orders_runs_by_time_and_uses_first_answer(clinic):
    runs = [
        {"result": "b", "run_time": NOON},
        {"result": "a", "run_time": NOON},
        {"result": "undated"},
    ]
    answers = [
        {"question": "History of an STI", "response_type": response}
        for response in (None, "Yes")
    ]
    tables = clinic(
        investigations=[_make_investigation("1", "p", runs=runs)],
        hts_tests=[_make_hts_record("1", patient_id="v", pregnant=2)],
        visits=[
            {
                "patient_id": "v",
                "person_id": "p",
                "sexual_history": {"sexually_active": 0, "answers": answers},
            }
        ],
    )
    columns = "test_one test_two test_three pregnant sexually_active sti_history"
    assert_rows(
        diagnoses.build_diagnosis_profiles(tables),
        columns,
        ("undated", "b", "a", None, "NO", None),
    )


def test_investigations_add_negatives_only_for_people_not_in_other_sources(clinic):
    investigations = [
        _make_investigation(str(i), person_id, "NEG")
        for i, person_id in enumerate(["p", "p", "q", None, None], 1)
    ]
    negatives_df = diagnoses.negative_results(
        clinic(
            investigations=investigations,
            hts_tests=[_make_hts_record("1"), _make_hts_record("4")],
        )
    )
    assert_rows(
        negatives_df,
        "source source_id",
        ("hts", "1"),
        ("hts", "4"),
        *(("Investigation", source_id) for source_id in "345")
    )


def test_person_details_selects_one_element_from_each_array(table):
    identifications = [
        {"id_type": id_type, "id_number": id_number}
        for id_type, id_number in [("x", None), ("z", "1"), ("a", "1")]
    ]
    profiles = [
        {"client_profile": "undated"},
        {"client_profile": "dated", "profile_date": DAY},
    ]
    persons_df = table(
        "persons",
        {
            "identifications": identifications,
            "phones": [None, "1"],
            "client_profiles": profiles,
        },
        {},
    )
    details_df = people.person_details(persons_df)
    assert_rows(
        details_df,
        "id_type phone client_profile",
        ("z", None, "undated"),
        (None, None, None),
    )


def test_clinical_stages_deduplicates_per_day_by_highest_art_id_then_last_entry(table):
    def make_art_record(art_id: str, *stages: str | None) -> dict:
        return {
            "art_id": art_id,
            "site_id": "A",
            "who_stages": [{"stage": stage} for stage in stages],
        }

    records_df = table(
        "art_records",
        make_art_record("a", "1", "2", "3"),
        make_art_record("b", "4", None),
        make_art_record("c"),
    )
    stages_df = events.clinical_stages(records_df)
    assert_rows(stages_df, "event_date art_id stage", (None, "b", None))


def test_infants_with_mothers_excludes_children_tested_after_730_days(clinic):
    tables = clinic(
        persons=[
            *(
                {"person_id": baby_id, "birthdate": DAY}
                for baby_id in ("infant", "older", "orphan")
            ),
            {
                "person_id": "mother",
                "live_births": [{"baby_id": "infant"}, {"baby_id": "older"}],
            },
            {
                "person_id": "father",
                "relationships": [{"member_id": "infant", "relation": "Child"}],
            },
            {
                "person_id": "elsewhere",
                "site_id": "B",
                "live_births": [{"baby_id": "orphan"}],
            },
        ],
        investigations=[
            _make_investigation(
                "1", "infant", "positive", test_date=DAY + timedelta(730)
            ),
            _make_investigation("2", "older", test_date=DAY + timedelta(731)),
            _make_investigation("3", "orphan", test_date=DAY),
            _make_investigation("4", "mother", "NEGATIVE"),
            _make_investigation("5", "mother"),
        ],
    )
    assert_rows(
        families.infants_with_mothers(tables),
        "route baby_id mother_id mother_test_id",
        ("birth", "infant", "mother", "4"),
        ("birth", "infant", "mother", "5"),
        ("relation", "infant", "father", None),
        ("birth", "orphan", None, None),
    )


def test_mother_always_has_live_birth_and_still_birth_rows(clinic):
    births = {
        "still_births": [{"sex": "MALE", "birth_time": NOON}],
        "live_births": [{"baby_id": "?"}],
    }
    mother = {"person_id": "m", **births}
    tables = clinic(
        persons=[mother],
        investigations=[_make_investigation("1", "m")],
        hts_tests=[_make_hts_record("1", lactating=1)],
    )
    expected = [
        ("live_birth", None, None, ""),
        ("still_birth", None, DAY, "Still Birth"),
    ]
    assert_rows(
        families.link_mothers_to_infants(tables),
        "route baby_id baby_birthdate delivery_status",
        *expected
    )
