"""Queries that read, audit and modify the six registry tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siloscope.jobs import exports
from siloscope.jobs.stored_tables import (
    get_insert_results,
    read_with_stable_keys,
    with_request_counts,
)
from siloscope.plans.running import run_job
from siloscope.registry.entities import (
    COMPANIES,
    DEVICES,
    ENTITIES,
    METRICS,
    SILOS,
    USERS,
    Entity,
)
from siloscope.sources.schemas import SCORE_COLUMNS, STATISTIC_COLUMNS, column_types
from siloscope.sources.tables import InputTables

_PUBLIC_DEVICE_COLUMNS = (
    "device_id",
    "device_name",
    "silo_id",
    "is_online",
    "last_seen_at",
    "created_at",
)
_PUBLIC_USER_COLUMNS = (
    "user_id",
    "company_id",
    "user_name",
    "email",
    "user_role",
    "mfa",
)
