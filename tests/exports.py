"""Helpers for building small survey exports. All respondents and answers are synthetic test data."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ratingshift.sources import schemas
from ratingshift.studies import EXP1, EXP2

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}

CODEBOOK = [
    {"line_no": line, "flow_id": f"FL_{letter}", "flow_key": letter}
    for line, letter in enumerate("BRECT")
]


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name].schema)),
        path,
    )


def write_data_folder(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to a data folder. By default both codebooks cover all letters and other tables are empty."""
    tables = {"exp1_codebook": CODEBOOK, "exp2_codebook": CODEBOOK, **tables}
    for name in TABLES:
        write_rows(
            folder / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(folder)


def exp1_response(name: str, **cells) -> dict:
    return {
        **_make_base_response(name),
        "finished": "TRUE",
        "start_date": "3/5/2024 10:00",
        **cells,
    }


def exp2_response(name: str, **cells) -> dict:
    return {
        **_make_base_response(name),
        "exclude_flag": "N",
        "t_scenario": "5",
        "agent": "dog",
        **cells,
    }


def exp1_story(story: int, letter: str, baseline: int, push: int) -> dict:
    """Return a story's column values, with passing attention checks and the same ratings for every item."""
    return {
        **_passing_attention_checks(story),
        **{f"s{story}{letter}_rate_{item}": str(baseline) for item in EXP1.items},
        **{f"push_{letter}_rate_{item}": str(push) for item in EXP1.items},
    }


def exp2_story(story: int, letter: str, baseline: int, push: int) -> dict:
    """Return a story's column values, with passing attention checks and the same ratings for every item."""
    return {
        **_passing_attention_checks(story),
        **{f"base_{story}{letter}_{item}": str(baseline) for item in EXP2.items},
        **{f"push_rate_{letter}_{item}": str(push) for item in EXP2.items},
    }


def _make_base_response(name: str) -> dict:
    id_fields = {"response_id": f"R_{name}", "participant_id": name}
    return {
        **id_fields,
        "site_id": 1,
        "recorded_at": datetime(2024, 3, 5),
        "push_direction": "UP",
    }


def _passing_attention_checks(story: int) -> dict:
    return {f"base_attention_{story}": "1", f"push_attention_{story}": "1"}
