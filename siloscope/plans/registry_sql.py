"""DuckDB SQL for the registry table queries.

Queries whose requests form dependency chains of arbitrary length have no SQL equivalent here; the tests compare
them against a service that processes requests sequentially.
"""

from siloscope.plans.telemetry_sql import json_kind, strict_json
from siloscope.registry.entities import (
    DEVICES,
    ENTITIES,
    METRICS,
    SILOS,
    USERS,
    Entity,
    RequestField,
    get_child_entities,
)

_REQUEST_SCHEMA_VALUES = ", ".join(
    f"('{entity.name}', '{field.name}', '{field.kind}', {field.required}, {field.default is not None}, "
    f"{list(field.choices or ())})"
    for entity in ENTITIES
    for field in entity.members
)


def _parse_timestamp(text_expr: str) -> str:
    return rf"TRY_CAST(if(regexp_matches({text_expr}, '(Z|[+-]\d\d:\d\d)$'), {text_expr}, {text_expr} || 'Z') AS TIMESTAMPTZ)"


CHECKED_REQUESTS = rf"""
    WITH forms (entity, name, kind, required, has_default, choices) AS (VALUES {_REQUEST_SCHEMA_VALUES}),
    bodies AS (
        SELECT *, if(json_type({strict_json("body")}) = 'OBJECT', TRY_CAST(body AS JSON), NULL) AS doc
        FROM api_requests WHERE verb IN ('POST', 'PATCH') AND entity IN (SELECT entity FROM forms)
    ), given AS (
        SELECT request_id, verb, entity, name, {json_kind("value")} AS found, value ->> '$' AS spelled
        FROM (SELECT *, unnest(json_keys(doc)) AS name, unnest(json_extract(doc, '$.*')) AS value FROM bodies)
    ), offenders AS (
        SELECT request_id, name FROM given LEFT JOIN forms USING (entity, name)
        WHERE kind IS NULL OR NOT CASE
            WHEN found = 'null'
                THEN NOT (required OR has_default) OR (verb = 'PATCH' AND name IN ('siloId', 'companyId'))
            WHEN kind = 'time' THEN found = 'string' AND {_parse_timestamp("spelled")} IS NOT NULL AND regexp_full_match(
                spelled, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            WHEN kind = 'email' THEN found = 'string' AND regexp_full_match(spelled, '[^\s@]+@[^\s@.]+(\.[^\s@.]+)+')
            ELSE found = kind AND (len(choices) = 0 OR list_contains(choices, spelled)) END
        UNION
        SELECT request_id, name FROM bodies JOIN forms USING (entity)
        WHERE verb = 'POST' AND required AND NOT list_contains(json_keys(doc), name)
    )
    SELECT bodies.*, if(doc IS NULL, 'body', coalesce(names, '')) AS problems, problems = '' AS is_valid
    FROM bodies
    LEFT JOIN (SELECT request_id, string_agg(name, ',' ORDER BY name) AS names FROM offenders GROUP BY request_id)
    USING (request_id)"""

VALIDATED_REQUESTS = (
    f"SELECT request_id, verb, entity, is_valid, problems FROM ({CHECKED_REQUESTS})"
)


def _extract_field_value(entity: Entity, field: RequestField) -> str:
    text_expr = f"(doc ->> '{field.name}')"
    return (
        _parse_timestamp(text_expr)
        if field.kind == "time"
        else f"TRY_CAST({text_expr} AS {entity.columns[field.column]})"
    )


def build_requests_sql(entity: Entity, http_method: str) -> str:
    """Build a query for matching requests, adding the body's foreign key (``parent``) and whether that row exists."""
    parent_field = next(
        field for field in entity.members if entity.is_parent_member(field)
    )
    return f"""
        SELECT *, coalesce(parent IN (SELECT {entity.parent.key} FROM {entity.parent.table}), false) AS has_parent
        FROM (SELECT *, TRY_CAST(doc ->> '{parent_field.name}' AS DOUBLE) AS parent
              FROM ({CHECKED_REQUESTS}) WHERE entity = '{entity.name}' AND verb = '{http_method}')"""


def build_insert_results_sql(
    entity: Entity,
    no_parent_status: str,
    success_status: str,
    duplicate_condition: str = "false",
) -> str:
    """Build a query for each POST's status and, if it is ``success_status``, the inserted row's columns."""

    def build_inserted_column(field: RequestField) -> str:
        default = "NULL" if field.default is None else repr(field.default)
        return f"if(is_stored, coalesce({_extract_field_value(entity, field)}, {default}), NULL) AS {field.column}"

    inserted_columns = ", ".join(map(build_inserted_column, entity.members))
    first_post_id_sql = f"SELECT min(request_id) FROM api_requests WHERE verb = 'POST' AND entity = '{entity.name}'"
    used_ids_sql = " UNION ALL ".join(
        f"SELECT {entity.key} FROM {source.table}"
        for source in (entity, *get_child_entities(entity))
    )
    return f"""
        SELECT request_id, status, {inserted_columns}, if(is_stored, requested_at, NULL) AS created_at,
               if(is_stored, request_id - ({first_post_id_sql}) + 1
                             + (SELECT greatest(max({entity.key}), 0) FROM ({used_ids_sql})), NULL) AS {entity.key}
        FROM (SELECT *, CASE WHEN NOT is_valid THEN 'invalid' WHEN NOT has_parent THEN '{no_parent_status}'
                             WHEN {duplicate_condition} THEN 'duplicate' ELSE '{success_status}' END AS status
              FROM ({build_requests_sql(entity, "POST")})),
             LATERAL (SELECT status = '{success_status}' AS is_stored)"""


def build_applied_patches_sql(entity: Entity) -> str:
    """Build a query for valid PATCH requests that target an existing row and do not reference a missing parent."""
    return f"""
        SELECT r.*, t.{entity.key} FROM ({build_requests_sql(entity, "PATCH")}) r
        JOIN {entity.table} t ON r.target_key = t.{entity.key}::VARCHAR
        WHERE is_valid AND (has_parent OR coalesce(parent, 0) = 0)"""


def build_patched_table_sql(
    entity: Entity, columns: str, with_deletes: bool = False
) -> str:
    """Build a query for each remaining row's key, patched ``columns`` (space-separated) and patch count."""

    def build_patched_column(column: str) -> str:
        field = next(
            (field for field in entity.members if field.column == column), None
        )
        if field is None:
            return f"any_value(t.{column}) AS {column}"
        is_provided = (
            "parent <> 0"
            if entity.is_parent_member(field)
            else f"json_exists(doc, '{field.name}')"
        )
        latest_value = f"last({_extract_field_value(entity, field)} ORDER BY request_id) FILTER ({is_provided})"
        return f"if(bool_or({is_provided}), {latest_value}, any_value(t.{column})) AS {column}"

    return f"""
        SELECT t.{entity.key}, {", ".join(map(build_patched_column, columns.split()))}, count(request_id) AS patches
        FROM {entity.table} t LEFT JOIN ({build_applied_patches_sql(entity)}) p ON p.{entity.key} = t.{entity.key}
        WHERE NOT EXISTS (FROM api_requests d WHERE {with_deletes} AND d.verb = 'DELETE'
                          AND d.entity = '{entity.name}' AND d.target_key = t.{entity.key}::VARCHAR)
        GROUP BY t.{entity.key}"""


_LIMIT_COLUMNS = "max_temperature, min_temperature, max_humidity, min_humidity, max_air_quality, min_air_quality"

INSERTED_SILOS = f"""
    SELECT request_id, status, silo_id, company_id, silo_name, description, grain, in_use, {_LIMIT_COLUMNS}, created_at
    FROM ({build_insert_results_sql(SILOS, "no_parent", "inserted")})"""

_EMAIL_IS_TAKEN = """
    (doc ->> 'email') IN (SELECT email FROM users)
    OR request_id > min(request_id) FILTER (is_valid AND has_parent) OVER (PARTITION BY doc ->> 'email')"""

INSERTED_USERS = f"""
    SELECT request_id, status, user_id, company_id, user_name, email, user_role, mfa, created_at
    FROM ({build_insert_results_sql(USERS, "no_parent", "inserted", _EMAIL_IS_TAKEN)})"""

PATCHED_SILOS = build_patched_table_sql(
    SILOS,
    f"company_id silo_name description grain in_use {_LIMIT_COLUMNS.replace(',', '')}",
)

MERGED_METRICS = build_patched_table_sql(
    METRICS,
    """silo_id period_start period_end avg_temperature avg_humidity avg_co2_ppm max_temperature min_temperature
       max_humidity min_humidity std_temperature std_humidity std_co2_ppm pct_over_temp pct_over_hum
       corr_temp_hum corr_temp_co2 created_at""",
    with_deletes=True,
)

REGISTERED_DEVICES = f"""
    WITH posted AS (
        SELECT doc ->> 'id' AS device_id, last(doc ->> 'name' ORDER BY request_id) AS name,
               last(parent::BIGINT ORDER BY request_id) FILTER (parent <> 0) AS silo,
               first(requested_at ORDER BY request_id) AS first_at, count(*) AS n
        FROM ({build_requests_sql(DEVICES, "POST")}) WHERE is_valid AND (has_parent OR coalesce(parent, 0) = 0) GROUP BY 1
    )
    SELECT device_id, coalesce(name, device_name) AS device_name, coalesce(silo, silo_id) AS silo_id,
           coalesce(is_online, false) AS is_online, last_seen_at, coalesce(created_at, first_at) AS created_at,
           devices.created_at IS NULL AS is_new, coalesce(n, 0) AS requests_applied
    FROM devices FULL JOIN posted USING (device_id)"""

DEVICES_WITH_SILO = """
    SELECT device_id, device_name, is_online, last_seen_at, silo_id, silo_name, devices.created_at
    FROM devices LEFT JOIN silos USING (silo_id)"""

SILOS_WITH_COMPANY = f"""
    SELECT silo_id, silo_name, s.description, grain, in_use, {_LIMIT_COLUMNS}, company_name, s.created_at, s.updated_at
    FROM silos s LEFT JOIN companies USING (company_id)"""

USERS_WITH_COMPANY = """
    SELECT user_id, user_name, email, user_role, mfa, mfa_enabled_at, company_id, company_name,
           users.created_at, users.updated_at
    FROM users LEFT JOIN companies USING (company_id)"""

METRICS_WITH_SILO = """
    SELECT metric_id, silo_name, m.* EXCLUDE (metric_id, silo_id)
    FROM stored_metrics m LEFT JOIN silos s ON s.silo_id = m.silo_id"""

COMPANY_ROSTERS = """
    SELECT company_id, company_name, cnpj, coalesce(u.n, 0) AS user_count, coalesce(s.n, 0) AS silo_count,
           coalesce(u.items, '') AS user_list, coalesce(s.items, '') AS silo_list
    FROM companies
    LEFT JOIN (SELECT company_id, count(*) AS n, string_agg(user_id || ':' || user_name, '|' ORDER BY user_id) AS items
               FROM users GROUP BY company_id) u USING (company_id)
    LEFT JOIN (SELECT company_id, count(*) AS n, string_agg(silo_id || ':' || silo_name, '|' ORDER BY silo_id) AS items
               FROM silos GROUP BY company_id) s USING (company_id)"""

ONLINE_BY_SILO = """
    SELECT silo_id, silo_name, count(device_id) AS device_count, count(*) FILTER (is_online) AS online_count,
           coalesce(string_agg(device_id, ',' ORDER BY device_id) FILTER (is_online), '') AS online_device_ids
    FROM silos LEFT JOIN devices USING (silo_id) GROUP BY ALL"""

ROSTER_PAGES = """
    SELECT company_id, list_name, page_no, count(*) AS item_count,
           string_agg(id || ':' || name, '|' ORDER BY id) AS item_list
    FROM (SELECT *, (row_number() OVER (PARTITION BY company_id, list_name ORDER BY id) - 1) // 1000 + 1 AS page_no
          FROM (SELECT company_id, 'users' AS list_name, user_id AS id, user_name AS name FROM users
                UNION ALL SELECT company_id, 'silos', silo_id, silo_name FROM silos))
    WHERE company_id IN (SELECT company_id FROM companies) GROUP BY ALL"""

ONLINE_PAGES = """
    SELECT silo_id, page_no, count(*) AS online_count, string_agg(device_id, ',' ORDER BY device_id) AS device_ids
    FROM (SELECT *, (row_number() OVER (PARTITION BY silo_id ORDER BY device_id) - 1) // 1000 + 1 AS page_no
          FROM devices WHERE is_online)
    WHERE silo_id IN (SELECT silo_id FROM silos) GROUP BY ALL"""

LOOKUP_RESULTS = """
    WITH directory (entity, target_key, row_key, row_label, created_at, parent_id, parent_name) AS (
        SELECT 'companies', company_id::VARCHAR, company_id::VARCHAR, company_name, created_at, NULL, NULL
            FROM companies
        UNION ALL SELECT 'users', user_id::VARCHAR, user_id::VARCHAR, user_name, u.created_at, company_id, company_name
            FROM users u LEFT JOIN companies USING (company_id)
        UNION ALL SELECT 'user_by_email', email, user_id::VARCHAR, user_name, u.created_at, company_id, company_name
            FROM users u LEFT JOIN companies USING (company_id)
        UNION ALL SELECT 'silos', silo_id::VARCHAR, silo_id::VARCHAR, silo_name, s.created_at, company_id, company_name
            FROM silos s LEFT JOIN companies USING (company_id)
        UNION ALL SELECT 'devices', device_id, device_id, device_name, d.created_at, silo_id, silo_name
            FROM devices d LEFT JOIN silos USING (silo_id)
        UNION ALL SELECT 'alerts', alert_id::VARCHAR, alert_id::VARCHAR, alert_type, a.created_at, silo_id, silo_name
            FROM alerts a LEFT JOIN silos USING (silo_id)
        UNION ALL SELECT 'metrics', metric_id::VARCHAR, metric_id::VARCHAR, NULL, m.created_at, silo_id, silo_name
            FROM stored_metrics m LEFT JOIN silos USING (silo_id)
    )
    SELECT request_id, entity, target_key, row_key IS NOT NULL AS found, row_key, row_label, created_at,
           parent_id, parent_name
    FROM api_requests LEFT JOIN directory USING (entity, target_key)
    WHERE verb = 'GET' AND entity IN ('companies', 'users', 'user_by_email', 'silos', 'devices', 'alerts', 'metrics')"""


def _build_audit_sql(entity: Entity) -> str:
    is_parent_null = is_orphan = "false"
    if parent := entity.parent:
        is_parent_null = f"{parent.key} IS NULL"
        is_orphan = f"NOT {is_parent_null} AND {parent.key} NOT IN (SELECT {parent.key} FROM {parent.table})"
    is_duplicate = " OR ".join(
        [f"count(*) OVER (PARTITION BY {column}) > 1" for column in entity.unique]
        or ["false"]
    )
    return f"""
        SELECT '{entity.table}' AS table_name, count(*) AS row_count, count(*) FILTER ({is_parent_null}) AS null_parents,
               count(*) FILTER (is_missing) AS missing_parents, count(*) FILTER (clashes) AS clashing_rows,
               max(created_at) AS last_created_at
        FROM (SELECT *, {is_orphan} AS is_missing, {is_duplicate} AS clashes FROM {entity.table})"""


REGISTRY_AUDIT = " UNION ALL ".join(map(_build_audit_sql, ENTITIES))

CASCADE_EFFECTS = """
    WITH named AS (
        SELECT entity || '/' || target_key AS path FROM api_requests WHERE verb = 'DELETE' AND target_key IS NOT NULL
    ), closed AS (
        SELECT company_id FROM companies WHERE 'companies/' || company_id IN (FROM named)
    ), emptied AS (
        SELECT silo_id FROM silos WHERE 'silos/' || silo_id IN (FROM named) OR company_id IN (FROM closed)
    ), candidates (table_name, entity, row_key, loses_parent) AS (
        SELECT 'companies', 'companies', company_id::VARCHAR, false FROM companies
        UNION ALL SELECT 'users', 'users', user_id::VARCHAR, company_id IN (FROM closed) FROM users
        UNION ALL SELECT 'silos', 'silos', silo_id::VARCHAR, company_id IN (FROM closed) FROM silos
        UNION ALL SELECT 'devices', NULL, device_id, silo_id IN (FROM emptied) FROM devices
        UNION ALL SELECT 'alerts', 'alerts', alert_id::VARCHAR, silo_id IN (FROM emptied) FROM alerts
        UNION ALL SELECT 'stored_metrics', 'metrics', metric_id::VARCHAR, silo_id IN (FROM emptied) FROM stored_metrics
    )
    SELECT table_name, row_key, if(table_name = 'devices', 'unassigned', 'deleted') AS effect,
           if(is_named, 'direct', 'cascade') AS cause
    FROM (SELECT *, entity || '/' || row_key IN (FROM named) AS is_named FROM candidates)
    WHERE is_named OR loses_parent"""
