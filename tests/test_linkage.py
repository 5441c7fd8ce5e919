"""Hand-written record linkage test cases. All names and identifiers are synthetic."""

from datetime import date

import pytest

from carelake.linkage.cascade import LINKED, UNMATCHED, match_samples, run_linkage
from carelake.linkage.extract import clean_extract
from carelake.linkage.retries import RetryReport, LinkageStore
from carelake.linkage.tiers import art_number_tier
from carelake.sources.tables import read_table
from tests.support import assert_rows, get_file_mtimes

ANN = {
    "first_name": "ann-marie ",
    "third_surname": "ONEIL",
    "sex": "Female",
    "dob": "3/4/85",
}


@pytest.fixture
def extract(table):
    def build_extract(*rows: dict):
        numbered_rows = (
            {"line_no": n, "sample_id": f"s{n}", "facility_id": "A", **row}
            for n, row in enumerate(rows, 1)
        )
        return table("lab_results", *numbered_rows)

    return build_extract


def _make_request(request_number: str, person_id: str, investigation_id: str) -> dict:
    request = {"laboratory_request_number": request_number}
    return {
        "person_investigation_id": investigation_id,
        "person_id": person_id,
        "request": request,
    }


def _make_enrolment(art_number: str, person_id: str, site_id: str = "A") -> dict:
    return {
        "art_id": art_number + person_id + site_id,
        "art_number": art_number,
        "person_id": person_id,
        "site_id": site_id,
    }


def test_highest_confidence_tier_takes_precedence_and_unmatched_samples_can_be_retried(
    spark, clinic, extract, tmp_path
):
    ann_demographics = {
        "firstname": "Ann Marie",
        "lastname": "O'Neil",
        "sex": "FEMALE",
        "birthdate": date(2085, 4, 3),
    }
    tables = clinic(
        investigations=[
            _make_request("R-1", "once", "i1"),
            _make_request("R-2", "twice", "i2"),
            _make_request("R3", "once", "i3"),
            _make_request("r-3", "once", "i4"),
        ],
        art_records=[
            _make_enrolment("T-1", "twice"),
            _make_enrolment("t1", "twice"),
            _make_enrolment("-", "blank"),
        ],
        persons=[{"person_id": "ann", **ann_demographics}],
    )
    samples_df = extract(
        {"client_sample_id": "r 1", **ANN},
        {"client_sample_id": "R2", "client_patient_id": "T/1"},
        {"client_sample_id": "R3", **ANN},
        {"client_sample_id": "R1", "facility_id": "B", "client_patient_id": ""},
    )
    result = run_linkage(samples_df, tables, 2025, str(tmp_path))
    assert_rows(
        result.links,
        "line_no tier person_id",
        (1, 1, "once"),
        (2, 2, "twice"),
        (3, 3, "ann"),
        (4, None, None),
    )
    assert result.left_after_tier == {1: 3, 2: 2, 3: 1}
    assert sorted(path.name for path in tmp_path.glob(f"{LINKED}.parquet/tier=*")) == [
        "tier=1",
        "tier=2",
        "tier=3",
    ]

    late_site_tables = clinic(
        investigations=[{**_make_request("R1", "late", "i5"), "site_id": "B"}]
    )
    retry_result = run_linkage(
        read_table(spark, str(tmp_path), UNMATCHED),
        late_site_tables,
        2025,
        str(tmp_path / "retry"),
    )
    assert_rows(retry_result.links, "line_no tier person_id", (4, 1, "late"))


def test_match_prefers_same_facility_then_lowest_site_id_and_skips_only_ambiguous_sites(
    clinic, extract
):
    person_sites = [("p", "A"), ("q", "A"), ("r", "B"), ("s", "C")]
    tier = art_number_tier(
        clinic(
            art_records=[
                _make_enrolment("7", person_id, site_id)
                for person_id, site_id in person_sites
            ]
        )
    )
    samples_df = extract(
        *(
            {"client_patient_id": "7", "facility_id": facility_id}
            for facility_id in ("A", "C", None)
        )
    )
    expected = [(1, "r", 2), (2, "s", 2), (3, "r", 2)]
    assert_rows(
        match_samples(samples_df, [tier]),
        "line_no person_id candidate_sites",
        *expected,
    )


def test_reused_sample_ids_are_suffixed_in_file_order(extract, many_partitions):
    rows = [
        ("x", "b"),
        ("x", "b"),
        ("x", None),
        ("x", "a"),
        ("y", "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
    ]
    cleaned_df = clean_extract(
        extract(
            *(
                {"sample_id": sample_id, "client_patient_id": patient_id}
                for sample_id, patient_id in rows
            )
        ),
        2025,
    )
    assert_rows(
        cleaned_df,
        "line_no sample_id",
        (1, "x_1"),
        (3, "x_2"),
        (4, "x_3"),
        (5, "y"),
        (6, None),
        (7, None),
    )


def test_retry_adds_links_and_preserves_existing_links_and_samples(
    spark, extract, clinic, tmp_path
):
    samples_df = extract(
        {"client_patient_id": "N1", "client_sample_id": "R1"},
        {"client_patient_id": "N2"},
        {},
    )
    initial_enrolments = [_make_enrolment("N1", "early", "B")]
    run_linkage(samples_df, clinic(art_records=initial_enrolments), 2025, str(tmp_path))
    # The late-arriving site's data would match the first sample at a higher-confidence tier.
    all_site_tables = clinic(
        art_records=[*initial_enrolments, _make_enrolment("N2", "late")],
        investigations=[_make_request("R1", "other", "i")],
    )
    store = LinkageStore(spark, str(tmp_path))
    assert store.retry(all_site_tables, 2025) == RetryReport(
        unmatched_before=2, unmatched_after=1
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        store.retry(all_site_tables, 2025) == RetryReport(1, 1)
        and get_file_mtimes(tmp_path) == mtimes_before
    )
    expected = [(1, 1, 2, "early"), (2, 2, 2, "late"), (3, None, None, None)]
    assert_rows(store.samples(2025), "line_no link_run tier person_id", *expected)
    with pytest.raises(FileExistsError):
        run_linkage(samples_df, all_site_tables, 2025, str(tmp_path))
