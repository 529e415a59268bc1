"""Streaming bridge that ingests device messages into the envelope log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from siloscope.jobs.messaging import log_layout
from siloscope.operators.messages import (
    LOG_PARTITIONS,
    to_log_records,
    rejected_messages,
    build_envelopes,
)
from siloscope.sources.scratch import cached
from siloscope.sources.store import Commit, TableStore, append
from siloscope.streaming.service import Schedule, start_service


def start_bridge(
    messages: DataFrame,
    store: TableStore,
    schedule: Schedule = Schedule(),
    log_partitions: int = LOG_PARTITIONS,
) -> StreamingQuery:
    """Append valid data messages to ``envelope_log``, keyed by device, and malformed ones to ``rejected_messages``."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        with cached(batch_df):
            commit(
                append(
                    "envelope_log",
                    log_layout(to_log_records(batch_df, partitions=log_partitions)),
                    "partition",
                ),
                append("rejected_messages", rejected_messages(batch_df)),
            )

    return start_service(build_envelopes(messages), store, schedule, process_batch)
