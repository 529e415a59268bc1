"""Helpers for building small test tables and comparing results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet

from siloscope.operators.ordering import SLICE_ROWS_SETTING
from siloscope.sources.schemas import SCHEMAS, column_types
from siloscope.sources.tables import InputTables

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.ui.showConsoleProgress": "false",
}

# Force small tables through the large-table code paths, with a different session time zone and ANSI mode.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SLICE_ROWS_SETTING: "2",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.ansi.enabled": "false",
}

# Aligned to the hour, so it is also a window boundary.
START = datetime(2025, 3, 11, 4, tzinfo=timezone.utc)
START_S = int(START.timestamp())

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "double": pyarrow.float64(),
    "string": pyarrow.string(),
    "binary": pyarrow.binary(),
    "boolean": pyarrow.bool_(),
    "timestamp": pyarrow.timestamp("us", "UTC"),
}

# Defaults for non-nullable columns that a test does not set. The password hash is a dummy value.
_COLUMN_DEFAULTS = {
    **dict.fromkeys(
        (
            "created_at",
            "updated_at",
            "requested_at",
            "observed_at",
            "period_start",
            "period_end",
        ),
        START,
    ),
    **dict.fromkeys(("silo_name", "device_name", "user_name"), "unnamed"),
    **dict.fromkeys(("is_online", "email_sent", "mfa"), False),
    **dict.fromkeys(("corr_temp_hum", "corr_temp_co2"), 0.0),
    "in_use": True,
    "grain": "soy",
    "user_role": "user",
    "password_hash": "made-up-hash",
    "alert_type": "temperature",
    "alert_level": "info",
    "command": "ping",
}


def at(seconds):
    return START + timedelta(seconds=seconds)


def make_history_entry(device_id, second, payload, delay=0):
    """Build a history row ``second`` seconds after START. Non-string payloads are serialized as JSON."""
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "device_id": device_id,
        "epoch_s": START_S + second,
        "payload": text,
        "stored_at": at(second + delay),
    }


def make_message(seq, topic, second, payload=None):
    return {"seq": seq, "topic": topic, "payload": payload, "received_at": at(second)}


def make_log_record(offset, value, second=0, partition=0):
    """Build a log record that arrived ``second`` seconds after START. A dict value is serialized as JSON."""
    text = json.dumps(value) if isinstance(value, dict) else value
    encoded = text.encode() if isinstance(text, str) else text
    return {
        "log_offset": offset,
        "log_partition": partition,
        "record_value": encoded,
        "arrived_at": at(second),
    }


def make_envelope(device_id, second, payload):
    return {"device_id": device_id, "payload": payload, "timestamp": START_S + second}


def request(request_id, verb, entity, target_key=None, body=None):
    return {
        "request_id": request_id,
        "requested_at": at(request_id),
        "verb": verb,
        "entity": entity,
        "target_key": None if target_key is None else str(target_key),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_arrow_table(table_name, rows):
    types = column_types(table_name)
    assert all(row.keys() <= types.keys() for row in rows)
    schema = pyarrow.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in types.items()]
    )
    return pyarrow.Table.from_pylist(
        [{**_COLUMN_DEFAULTS, **row} for row in rows], schema
    )


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame from ``rows`` with the schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


class FixtureTables(InputTables):
    @classmethod
    def empty(cls, spark, data_dir):
        Path(data_dir).mkdir()
        return cls(spark, str(data_dir)).put(**dict.fromkeys(SCHEMAS, ()))

    def put(self, **tables):
        for table_name, rows in tables.items():
            pyarrow.parquet.write_table(
                make_arrow_table(table_name, rows),
                f"{self.folder}/{table_name}.parquet",
            )
        return self


def submit_selected_checks(fixture_request, check):
    """Run ``check`` on the ``query`` of every selected test that uses the fixture, and return futures by query.

    Checks run concurrently because a single small query leaves most cores idle.
    """
    test_items = (
        item
        for item in fixture_request.session.items
        if fixture_request.fixturename in item.fixturenames
    )
    queries = [item.callspec.params["query"] for item in test_items]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(check, query) for query in queries}


def run_sql(data_dir, statement):
    """Run a DuckDB query over the tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def read_parquet_rows(data_dir, table_name):
    return pyarrow.parquet.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_as_dicts(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    tuples = sorted(
        (tuple(row.values()) for row in collect_as_dicts(df.select(*columns))),
        key=_sort_key,
    )
    return tuples if len(columns) > 1 else [value for (value,) in tuples]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(df, metric):
    """Execute ``df`` and sum ``metric`` over all shuffle exchanges in its physical plan."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def _sort_key(row):
    """Sort by non-float values first, so floating-point error does not misalign the rows being compared."""
    exact_key = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_key = [
        (
            (2, 0)
            if value != value
            else (1, round(value, 6)) if isinstance(value, float) else (0, 0)
        )
        for value in row
    ]
    return exact_key, float_key


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert two lists of dicts match on the columns of ``expected``, ignoring order, with 1e-9 float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = list(expected[0]) if expected else []
    sorted_rows = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        diffs = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row, strict=True)
            if not _values_equal(*pair)
        }
        assert not diffs, f"{diffs} in {actual_row}"
