"""Persist report windows as period records, alerts and company events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from siloscope.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_number
from siloscope.jobs.layout import (
    partition_by_company,
    partition_by_hour,
    upsert_by_hour,
)
from siloscope.jobs.reports import score_updated_windows
from siloscope.jobs.stored_tables import (
    build_append_write,
    read_current_table,
    build_table_write,
)
from siloscope.operators import feeds
from siloscope.operators.alerts import ALERT_RULES, rule_number, threshold_alerts
from siloscope.operators.skew import lookup_join
from siloscope.operators.windows import WINDOW_KEY, ReportSettings
from siloscope.registry.entities import ALERTS, METRICS, Entity
from siloscope.registry.validation import with_validation_errors
from siloscope.registry.views import post_body
from siloscope.sources.scratch import materialize, scratch_scope
from siloscope.sources.store import (
    TableStore,
    TableWrite,
    append,
    collect_partition_values,
)
from siloscope.sources.tables import InputTables

# Maps each window to its record id and the first of its reserved alert ids (one per rule).
WINDOW_RECORDS_TABLE = "window_records"

_ID_BUCKETS = 1_024


def record_cycle(
    tables: InputTables,
    store: TableStore,
    cutoff_s: int,
    settings: ReportSettings = ReportSettings(),
) -> None:
    """Score windows with new readings up to ``cutoff_s``, upsert them into ``stored_metrics`` and write their alerts.

    A window changed by a late reading keeps its ids: its record is updated, and its ``alerts`` are inserted,
    updated or deleted. New records and new alerts are published to ``company_feed``. Windows that are invalid
    or whose silo does not exist go to ``refused_windows``. All writes are committed atomically with the cursor,
    so an interrupted or repeated cycle creates no duplicates.
    """
    cursor_s = store.progress.get("recorded_through_s")
    if cursor_s is not None and cutoff_s <= cursor_s:
        return
    silos = tables["silos"]
    with scratch_scope():
        validated = materialize(
            _with_rejection_reason(
                score_updated_windows(tables, cursor_s, cutoff_s, settings), silos
            )
        )
        rejected = validated.filter("reason IS NOT NULL").select(
            *WINDOW_KEY, "silo_id", "reason", "problems"
        )
        windows, id_progress = _assign_window_ids(
            tables, store, validated.filter("reason IS NULL")
        )
        new_windows = windows.filter("is_new")
        updated_windows = windows.filter("NOT is_new")
        days = collect_partition_values(
            updated_windows.withColumn(
                "day", period_number("created_at", SECONDS_PER_DAY)
            ),
            "day",
        )

        alert_cols = {
            "alert_id": col("first_alert_id") + rule_number(),
            "updated_at": col("created_at"),
        }
        alerts = materialize(
            ALERTS.shape(threshold_alerts(windows, silos).withColumns(alert_cols))
        )
        new_alerts = (
            alerts.join(store.read(ALERTS.table, days), "alert_id", "left_anti")
            if days
            else alerts
        )
        id_mapping = new_windows.select(*WINDOW_KEY, "metric_id", "first_alert_id")
        store.commit(
            _build_upsert_write(
                tables, store, METRICS, METRICS.shape(windows), updated_windows, days
            ),
            _build_upsert_write(
                tables,
                store,
                ALERTS,
                alerts,
                get_reserved_alert_ids(updated_windows),
                days,
            ),
            append(
                "company_feed",
                partition_by_company(
                    feeds.company_events(METRICS.shape(new_windows), new_alerts, silos)
                ),
                "bucket",
            ),
            append(
                WINDOW_RECORDS_TABLE,
                partition_by_hour(id_mapping, "period_start", *WINDOW_KEY),
                "hour",
            ),
            upsert_by_hour(
                store, "refused_windows", rejected, "period_start", WINDOW_KEY
            ),
            progress={"recorded_through_s": cutoff_s, **id_progress},
        )


def get_reserved_alert_ids(windows: DataFrame) -> DataFrame:
    """Return every ``alert_id`` reserved for each ``metric_id``, whether or not the alert exists."""
    first_id = col("first_alert_id")
    return windows.select(
        "metric_id",
        explode(sequence(first_id, first_id + len(ALERT_RULES) - 1)).alias("alert_id"),
    )


def _with_rejection_reason(report: DataFrame, silos: DataFrame) -> DataFrame:
    """Validate each window as a POST request and add its rejection ``reason`` (null if accepted)."""
    requests = report.withColumns(
        {"verb": lit("POST"), "entity": lit(METRICS.name), "body": post_body(METRICS)}
    )
    validated = with_validation_errors(requests).select(
        *report.columns, "is_valid", "problems"
    )
    joined = lookup_join(
        validated, silos.select("silo_id", lit(True).alias("has_silo")), "silo_id"
    )
    reason = when(~col("is_valid"), "invalid").when(isnull("has_silo"), "no_silo")
    return joined.select(
        *report.columns,
        col("period_end").alias("created_at"),
        reason.alias("reason"),
        "problems",
    )


def _assign_window_ids(
    tables: InputTables, store: TableStore, windows: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Look up ids for existing windows and generate ids for new ones.

    Also returns the id high-water marks, as progress entries that reserve the new ids when committed.
    """
    progress_keys = {entity: f"highest {entity.key}" for entity in (METRICS, ALERTS)}

    def get_max_id(entity: Entity) -> int:
        if progress_keys[entity] in store.progress:
            return store.progress[progress_keys[entity]]
        return max(
            read_current_table(tables, store, entity).agg(F.max(entity.key)).first()[0]
            or 0,
            0,
        )

    if WINDOW_RECORDS_TABLE in store:
        hours = collect_partition_values(
            windows.withColumn("hour", period_number("period_start", SECONDS_PER_HOUR)),
            "hour",
        )
        windows = windows.join(
            store.read(WINDOW_RECORDS_TABLE, hours).drop("hour"),
            list(WINDOW_KEY),
            "left",
        )
    else:
        windows = windows.withColumns(
            dict.fromkeys(("metric_id", "first_alert_id"), lit(None).cast("bigint"))
        )

    # Number each hash bucket independently with a stride of 1,024, to avoid moving all windows to a single task.
    bucket = pmod(xxhash64(*WINDOW_KEY), _ID_BUCKETS)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*WINDOW_KEY))
        .cast("bigint")
    )
    max_metric_id = get_max_id(METRICS)
    max_alert_id = get_max_id(ALERTS)
    id_offset = col("number")
    id_cols = {
        "is_new": isnull("metric_id"),
        "metric_id": coalesce("metric_id", max_metric_id + 1 + id_offset),
        "first_alert_id": coalesce(
            "first_alert_id", max_alert_id + 1 + id_offset * len(ALERT_RULES)
        ),
    }
    with_ids = materialize(
        windows.withColumn(
            "number", (row_number - 1) * _ID_BUCKETS + bucket
        ).withColumns(id_cols)
    )
    num_reserved = with_ids.agg(F.max(id_offset + 1)).first()[0] or 0
    return with_ids, {
        progress_keys[METRICS]: max_metric_id + num_reserved,
        progress_keys[ALERTS]: max_alert_id + num_reserved * len(ALERT_RULES),
    }


def _build_upsert_write(
    tables: InputTables,
    store: TableStore,
    entity: Entity,
    df: DataFrame,
    replaced_keys: DataFrame,
    days: set[int],
) -> TableWrite:
    """Build a write that deletes ``replaced_keys`` and inserts ``df``, rewriting only the partitions in ``days``."""
    if not days:
        return build_append_write(tables, store, entity, df)
    unchanged = entity.shape(store.read(entity.table, days)).join(
        replaced_keys.select(entity.key), entity.key, "left_anti"
    )
    return build_table_write(store, entity, unchanged.unionByName(df), days)
