"""Sequential, in-memory reference implementation of the management service, used to verify the bulk jobs."""

import json
import re
from datetime import datetime, timezone

from siloscope.registry.entities import (
    ALERTS,
    ENTITIES,
    METRICS,
    SILOS,
    get_child_entities,
)
from tests.support import read_parquet_rows

ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}


def parse_time(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?", text
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def is_email(text):
    local_part, *domains = text.split("@")
    labels = domains[0].split(".") if len(domains) == 1 else []
    return (
        bool(local_part)
        and len(labels) >= 2
        and all(labels)
        and not any(map(str.isspace, text))
    )


def is_valid_value(entity, member, verb, value):
    if value is None:
        return (verb == "PATCH" and entity.is_parent_member(member)) or (
            not member.required and member.default is None
        )
    if isinstance(value, str):
        validators = {
            "time": parse_time,
            "email": is_email,
            "string": lambda text: text in (member.choices or [text]),
        }
        return member.kind in validators and bool(validators[member.kind](value))
    return member.kind == {bool: "boolean", int: "number", float: "number"}.get(
        type(value)
    )


def parse_request_body(entity, verb, text):
    """Parse a JSON request body into a dict of column values, or return None if it is invalid."""
    try:
        body = json.loads(text or "")
    except ValueError:
        return None
    members = {member.name: member for member in entity.members}
    if not isinstance(body, dict) or not body.keys() <= members.keys():
        return None
    if verb == "POST" and any(
        member.required and name not in body for name, member in members.items()
    ):
        return None
    if not all(
        is_valid_value(entity, members[name], verb, value)
        for name, value in body.items()
    ):
        return None
    converters = {"timestamp": parse_time, "double": float}
    updates = {members[name].column: value for name, value in body.items()}
    for column, value in updates.items():
        if value is not None and entity.columns[column] in converters:
            updates[column] = converters[entity.columns[column]](value)
    return updates


class ReferenceService:
    def __init__(self, data_dir):
        self.requests = sorted(
            read_parquet_rows(data_dir, "api_requests"),
            key=lambda request: request["request_id"],
        )
        self.tables = {
            entity: {
                str(row[entity.key]): {**dict.fromkeys(entity.columns), **row}
                for row in read_parquet_rows(data_dir, entity.table)
            }
            for entity in ENTITIES
        }

    def run(self, entity=None, verbs=("POST", "PATCH", "DELETE")):
        """Process the requests matching ``entity`` and ``verbs``, and return their statuses by request ID."""
        selected_requests = (
            req
            for req in self.requests
            if req["verb"] in verbs and (not entity or req["entity"] == entity.name)
        )
        return {
            request["request_id"]: self.handle(request) for request in selected_requests
        }

    def rows(self, entity):
        """Return the rows of the entity's table. Generated IDs are None."""
        return list(self.tables[entity].values())

    def handle(self, request):
        entity = ENTITIES_BY_NAME.get(request["entity"])
        verb = request["verb"]
        if entity is None or verb not in entity.verbs:
            return "no_route"
        updates = (
            {}
            if verb == "DELETE"
            else parse_request_body(entity, verb, request["body"])
        )
        if updates is None:
            return "invalid"
        table = self.tables[entity]
        key = (
            request["target_key"]
            if verb != "POST"
            else updates.get(entity.key, ("new", request["request_id"]))
        )
        if verb != "POST" and key not in table:
            return "not_found"
        if verb == "DELETE":
            self.delete(entity, key)
            return "applied"

        if entity.parent and entity.parent.key in updates:
            parent_id = updates[entity.parent.key]
            if not parent_id and not (verb == "POST" and entity.has_generated_key):
                del updates[entity.parent.key]
            elif (
                parent_id != int(parent_id)
                or str(int(parent_id)) not in self.tables[entity.parent]
            ):
                return "no_parent"
            else:
                updates[entity.parent.key] = int(parent_id)
        for column in updates.keys() & entity.unique:
            if any(
                row[column] == updates[column]
                for other_key, row in table.items()
                if other_key != key
            ):
                return "duplicate"

        if key not in table:
            defaults = {member.column: member.default for member in entity.members}
            defaults.update(is_online=False, created_at=request["requested_at"])
            table[key] = {column: defaults.get(column) for column in entity.columns}
        table[key].update(updates)
        if "updated_at" in entity.columns:
            table[key]["updated_at"] = request["requested_at"]
        if entity is METRICS and verb == "POST":
            self.raise_alerts(key, table[key])
        return "applied"

    def raise_alerts(self, key, record):
        """Insert an alert for each exceeded silo limit. The message is left null; other tests cover its wording."""
        for measure in ("temperature", "humidity"):
            mean = record[f"avg_{measure}"]
            limit = self.tables[SILOS][str(record["silo_id"])][f"max_{measure}"]
            if limit and mean is not None and mean > limit:
                alert = [
                    None,
                    record["silo_id"],
                    measure,
                    "critical",
                    mean,
                    False,
                    None,
                    *[record["created_at"]] * 2,
                ]
                self.tables[ALERTS][(*key, measure)] = dict(
                    zip(ALERTS.columns, alert, strict=True)
                )

    def delete(self, entity, key):
        deleted_id = self.tables[entity].pop(key)[entity.key]
        for child in get_child_entities(entity):
            for child_key, row in list(self.tables[child].items()):
                if deleted_id is None or row[entity.key] != deleted_id:
                    continue
                if child.outlives_parent:
                    row[entity.key] = None
                else:
                    self.delete(child, child_key)
