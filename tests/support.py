"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import json
import os
from collections.abc import Iterable
from contextlib import redirect_stdout

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from draftlens import schemas
from draftlens.plans import sql


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as "sf0.01"."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema. Trailing columns omitted from a record are null."""
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in records], to_arrow_schema(struct)
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as sorted tuples with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sort_rows(tuple(row) for row in collected)


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's DuckDB statements against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in schemas.INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql.build_statement(name)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use an absolute tolerance of 1e-9."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=0, atol=1e-9, err_msg=field.name
            )
        elif not left.equals(right):
            mismatch_index = next(
                i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the physical plan. The DataFrame must not have been executed yet."""
    return get_physical_plan(df).count(") Exchange\n")


def make_index_page(*heroes: str) -> str:
    """Build a synthetic index page with ten menu links followed by the hero links."""
    return "".join(
        f'<a href="/heroes/{link}">x</a>'
        for link in [*(f"menu{n}" for n in range(10)), *heroes]
    )


def make_matchup_page(*cells: tuple[str, str]) -> str:
    """Build a synthetic matchup page with one row per ``(opponent, advantage cell text)`` pair."""
    row_template = '<tr data-link-to="/heroes/{}"><td></td><td>x</td><td>{}</td></tr>'
    return f"<table>{''.join(row_template.format(*cell) for cell in cells)}</table>"


def payload(
    heroes: Iterable[str | None] = "ABCDEFGHIJ", without: str = "", **overrides: object
) -> str:
    """Build a synthetic JSON payload for an old radiant win, applying ``overrides`` and omitting the ``without`` field."""
    match = {
        "start_time": 0,
        "radiant_win": True,
        "players": [{"hero_name": hero} for hero in heroes],
        **overrides,
    }
    return json.dumps({name: value for name, value in match.items() if name != without})


def make_match_rows(
    match_id: int, radiant: Iterable[str], dire: Iterable[str], radiant_win: bool
) -> list[tuple]:
    """Build the ``match_heroes`` rows for one match."""
    return [
        (match_id, radiant_win, hero, is_radiant)
        for is_radiant, team in ((True, radiant), (False, dire))
        for hero in team
    ]
