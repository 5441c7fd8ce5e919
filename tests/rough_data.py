"""Generate a dirty copy of the source tables for tests, with nulls injected at every nesting level and skewed keys."""

import random
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

_NULL_FRACTION = 0.03

# Table name -> (non-nullable columns, skewed columns). About a third of the rows get the same skewed values.
_TABLES = {
    "lab_orders": ("row_id", "task_id long_request_number"),
    "programme_reports": ("row_id programme", "encounter_id"),
    "change_feed": ("seq site_id", "site_id payload"),
    "persons": ("person_id site_id", "firstname lastname birthdate sex"),
    "visits": ("patient_id site_id", "site_id person_id art_visit"),
    "investigations": ("person_investigation_id site_id", "site_id person_id"),
    "hts_tests": ("hts_id site_id", "hts_number"),
    "art_records": ("art_id site_id", "art_number"),
    "lab_results": ("line_no", "sample_id"),
    "facilities": ("line_no", "district"),
    "backup_submissions": ("", "site_id"),
    "diabetes_screenings": ("screening_id", "age bmi"),
    "documents": ("doc_id", "text"),
    "pages": ("page_id", ""),
    "articles": ("article_id", "text"),
}


def _inject_nulls(value: Any, rng: random.Random) -> Any:
    if rng.random() < _NULL_FRACTION:
        return None
    if isinstance(value, dict):
        return {name: _inject_nulls(field, rng) for name, field in value.items()}
    return (
        [_inject_nulls(element, rng) for element in value]
        if isinstance(value, list)
        else value
    )


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    rng = random.Random(7)
    for name, (non_null_cols, skewed_cols) in _TABLES.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        template_row = next(
            row
            for row in rows
            if all(row[column] is not None for column in skewed_cols.split())
        )
        skewed_values = {column: template_row[column] for column in skewed_cols.split()}
        skewed_rows = (
            {**row, **skewed_values} if rng.random() < 1 / 3 else row for row in rows
        )
        dirty_rows = [
            {
                column: (
                    value
                    if column in non_null_cols.split()
                    else _inject_nulls(value, rng)
                )
                for column, value in row.items()
            }
            for row in skewed_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(dirty_rows, table.schema),
            target_dir / f"{name}.parquet",
        )
