"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from groundswell.operators.lookback import Lookback
from groundswell.operators.points import deduplicate_points
from groundswell.schemas import INPUTS, Columns, to_ddl
from groundswell.settings import CURRENTLY

NOW = datetime(2024, 1, 31, tzinfo=UTC)
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def get_sample_folder(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def ago(**duration: float) -> datetime:
    """Return :data:`NOW` minus the given duration."""
    return NOW - timedelta(**duration)


def make_arrow_table(columns: Columns, rows) -> pa.Table:
    """Build an Arrow table from rows given as tuples or dicts."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def make_df(spark: SparkSession, columns: Columns | str, rows) -> DataFrame:
    """Build a DataFrame with the given columns, or with the schema of the named input table."""
    columns = INPUTS[columns] if isinstance(columns, str) else columns
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def save_table(folder: Path, name: str, rows, columns: Columns | None = None) -> None:
    """Write rows to a Parquet file for the named input table."""
    pq.write_table(
        make_arrow_table(columns or INPUTS[name], rows), folder / f"{name}.parquet"
    )


def list_files_recursive(folder: str | Path) -> set[str]:
    """Return the paths of all files in a directory and its subdirectories."""
    return {str(path) for path in Path(folder).rglob("*") if path.is_file()}


def count_scanned_files(rows: DataFrame) -> int:
    """Count the files selected by a DataFrame's Parquet scans after partition pruning."""
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName().startswith("Scan parquet")
    ]
    return sum(scan.selectedPartitions().totalNumberOfFiles() for scan in scans)


def get_executed_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def rows_scanned(rows: DataFrame) -> int:
    """Execute a DataFrame and count the rows output by its file scans."""

    def count_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return count_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_scan_rows(node.plan())
        return sum(
            count_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    rows.collect()
    return count_scan_rows(rows._jdf.queryExecution().executedPlan())


def count_parquet_rows(paths) -> int:
    """Count the rows in the given Parquet files, ignoring other file types."""
    return sum(
        pq.read_metadata(path).num_rows for path in paths if path.endswith(".parquet")
    )


def stop(*_, **__):
    """Raise ``InterruptedError`` to simulate a job being interrupted at the patched step."""
    raise InterruptedError


def write(
    seq: int, doi: str | None, ts: datetime, score: float = 1.0, **overrides
) -> dict:
    """Build a write log row. ``written_at`` defaults to one second after the post's timestamp."""
    defaults = {
        "contains_abstract_raw": 0.25,
        "sentiment_raw": -0.5,
        "followers": 120,
        "length": 140,
        "questions": 1,
    }
    defaults |= {
        "exclamations": 0,
        "bot_rating": 1.0,
        "time_score": 3.0,
        "type_factor": 1.0,
        "user_score": 2.0,
    }
    defaults |= {
        "content_score": 5.0,
        "count": 1,
        "written_at": ts + timedelta(seconds=1),
    }
    return (
        defaults | {"seq": seq, "doi": doi, "ts": ts, "score": float(score)} | overrides
    )


def posts(doi: str, scores, every_s: float = 1.0) -> list[dict]:
    """Build one write log row per score, evenly spaced in time and ending just before :data:`NOW`."""
    return [
        write(i, doi, ago(seconds=(len(scores) - i) * every_s), score)
        for i, score in enumerate(scores)
    ]


def make_current_lookback(
    spark: SparkSession, writes, as_of: datetime = NOW, min_count: int = 0
) -> Lookback:
    """Build the six-hour lookback from write log rows. By default, every publication is eligible."""
    horizon = replace(CURRENTLY, min_count=min_count)
    return Lookback.from_points(
        deduplicate_points(make_df(spark, "raw_points", writes)), [horizon], as_of
    )


def make_event_json(
    doi="10.5555/a",
    timestamp="2024-01-30T23:00:00Z",
    without: str | None = None,
    **overrides,
) -> str:
    """Return a synthetic discussion event as a JSON string."""
    defaults = {
        "score": 10.0,
        "contains_abstract_raw": 0.25,
        "sentiment_raw": -0.5,
        "followers": 120,
        "length": 140,
    }
    defaults |= {
        "question_mark_count": 1,
        "exclamation_mark_count": 0,
        "bot_rating": 1.0,
        "time_score": 3.0,
    }
    defaults |= {"type_factor": 1.0, "user_score": 2.0, "content_score": 5.0}
    fields = {
        key: value for key, value in (defaults | overrides).items() if key != without
    }
    return json.dumps(
        {
            "timestamp": timestamp,
            "obj": {"data": {"doi": doi}},
            "subj": {"processed": fields},
        }
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with timestamps in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUTS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    actual, expected = (
        rows.sort_by([(field.name, "ascending") for field in fields])
        for rows in (actual, expected)
    )
    for field in fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                err_msg=field.name,
            )
        else:
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not differences
            ), f"{field.name} differs in {len(differences)} rows, first {differences[0]}"
