"""Definitions of the six registry tables: primary keys, parent tables, unique columns and request schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from siloscope.sources.schemas import column_types


@dataclass(frozen=True)
class RequestField:
    """A request body field and the column it maps to.

    ``kind`` is 'string', 'number', 'boolean', 'time', 'email', or 'null' for a field that only accepts null.
    """

    name: str
    column: str
    kind: str = "string"
    required: bool = False
    default: str | bool | float | None = None
    choices: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Entity:
    """A registry table, identified in requests by ``name``."""

    name: str
    table: str
    key: str
    members: tuple[RequestField, ...]
    label: str | None = None
    parent: Entity | None = None
    unique: tuple[str, ...] = ()
    verbs: tuple[str, ...] = ("POST", "PATCH", "DELETE")
    outlives_parent: bool = False
    grows_with_time: bool = False

    @property
    def has_generated_key(self) -> bool:
        """Whether the primary key is generated. If the caller supplies it instead, POST is an upsert."""
        return all(field.column != self.key for field in self.members)

    @property
    def columns(self) -> dict[str, str]:
        """Column types by name: the declared schema, followed by columns defined only by request fields."""
        columns = column_types(self.table)
        for field in self.members:
            columns.setdefault(
                field.column, "double" if field.kind == "number" else "string"
            )
        return columns

    def is_parent_member(self, field: RequestField) -> bool:
        return self.parent is not None and field.column == self.parent.key

    def shape(self, df: DataFrame) -> DataFrame:
        """Select exactly ``columns`` from ``df``, filling missing columns with typed nulls."""
        input_columns = set(df.columns)
        return df.select(
            *(
                name if name in input_columns else lit(None).cast(dtype).alias(name)
                for name, dtype in self.columns.items()
            )
        )


COMPANIES = Entity(
    name="companies",
    table="companies",
    key="company_id",
    label="company_name",
    unique=("company_name", "cnpj"),
    members=(
        RequestField("name", "company_name", required=True),
        RequestField("CNPJ", "cnpj", required=True),
        RequestField("description", "description"),
        RequestField("address", "address"),
    ),
)

USERS = Entity(
    name="users",
    table="users",
    key="user_id",
    label="user_name",
    parent=COMPANIES,
    unique=("email",),
    members=(
        RequestField("name", "user_name", required=True),
        RequestField("email", "email", "email", required=True),
        RequestField("password", "password_hash", required=True),
        RequestField("companyId", "company_id", "number", required=True),
        RequestField("role", "user_role", default="user", choices=("admin", "user")),
        RequestField("mfa", "mfa", "boolean", default=True),
        RequestField("mfaSecret", "mfa_secret"),
        RequestField("mfaEnabledAt", "mfa_enabled_at", "null"),
    ),
)

SILOS = Entity(
    name="silos",
    table="silos",
    key="silo_id",
    label="silo_name",
    parent=COMPANIES,
    members=(
        RequestField("name", "silo_name", required=True),
        RequestField("grain", "grain", required=True),
        RequestField("companyId", "company_id", "number", required=True),
        RequestField("description", "description"),
        RequestField("inUse", "in_use", "boolean", default=False),
        RequestField("maxTemperature", "max_temperature", "number"),
        RequestField("minTemperature", "min_temperature", "number"),
        RequestField("maxHumidity", "max_humidity", "number"),
        RequestField("minHumidity", "min_humidity", "number"),
        RequestField("maxAirQuality", "max_air_quality", "number"),
        RequestField("minAirQuality", "min_air_quality", "number"),
    ),
)

DEVICES = Entity(
    name="devices",
    table="devices",
    key="device_id",
    label="device_name",
    parent=SILOS,
    verbs=("POST",),
    outlives_parent=True,
    members=(
        RequestField("id", "device_id", required=True),
        RequestField("name", "device_name", required=True),
        RequestField("siloId", "silo_id", "number"),
    ),
)

ALERTS = Entity(
    name="alerts",
    table="alerts",
    key="alert_id",
    label="alert_type",
    parent=SILOS,
    grows_with_time=True,
    members=(
        RequestField(
            "type",
            "alert_type",
            required=True,
            choices=("temperature", "humidity", "airQuality"),
        ),
        RequestField("siloId", "silo_id", "number", required=True),
        RequestField(
            "level",
            "alert_level",
            default="info",
            choices=("info", "warning", "critical"),
        ),
        RequestField("currentValue", "current_value", "number"),
        RequestField("emailSent", "email_sent", "boolean", default=False),
        RequestField("message", "message"),
    ),
)

METRICS = Entity(
    name="metrics",
    table="stored_metrics",
    key="metric_id",
    parent=SILOS,
    grows_with_time=True,
    members=(
        RequestField("siloId", "silo_id", "number", required=True),
        RequestField("periodStart", "period_start", "time", required=True),
        RequestField("periodEnd", "period_end", "time", required=True),
        RequestField("averageTemperature", "avg_temperature", "number"),
        RequestField("averageHumidity", "avg_humidity", "number"),
        RequestField("averageAirQuality", "avg_co2_ppm", "number"),
        RequestField("maxTemperature", "max_temperature", "number"),
        RequestField("minTemperature", "min_temperature", "number"),
        RequestField("maxHumidity", "max_humidity", "number"),
        RequestField("minHumidity", "min_humidity", "number"),
        RequestField("stdTemperature", "std_temperature", "number"),
        RequestField("stdHumidity", "std_humidity", "number"),
        RequestField("stdAirQuality", "std_co2_ppm", "number"),
        RequestField("percentOverTempLimit", "pct_over_temp", "number"),
        RequestField("percentOverHumLimit", "pct_over_hum", "number"),
        # Clients send two of the correlations under these names.
        RequestField("alertsCount", "corr_temp_hum", "number", default=0.0),
        RequestField("criticalAlertsCount", "corr_temp_co2", "number", default=0.0),
        RequestField("environmentScore", "environment_score", "number"),
        RequestField("spoilageRiskProbability", "risk_probability", "number"),
        RequestField("spoilageRiskCategory", "risk_category"),
    ),
)

# In dependency order: parent tables precede their children.
ENTITIES = (COMPANIES, USERS, SILOS, DEVICES, ALERTS, METRICS)


def get_child_entities(entity: Entity) -> list[Entity]:
    """Return the entities with a foreign key to ``entity``."""
    return [child for child in ENTITIES if child.parent is entity]
