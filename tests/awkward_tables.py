"""Small random tables that cover edge cases: ties, exact timeouts, zero ids, NaN and malformed text.

All data, including names, emails and passwords, is synthetic.
"""

import json
import math
import random

from siloscope.registry.entities import ENTITIES
from siloscope.sources.schemas import column_types
from tests.support import (
    START_S,
    at,
    make_history_entry,
    make_message,
    make_log_record,
    request,
)

DEVICES = ["a", "A", "a ", "", "é:1", "\U0001f33e", "～", "unknown"]
IDS = [-3, 0, 1, 2, 3, 10, 5_000_000_001]
LEVELS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -5.0,
    2.5,
    20.0,
    21.0,
    25.0,
    26.0,
    65.0,
    70.0,
    75.0,
    76.0,
]


class RandomDataGenerator(random.Random):
    def parent(self):
        return self.choice([*IDS, 1, 1, 99, None])

    def second(self, num_steps, step=30):
        """Return a random multiple of ``step``, sometimes offset by one microsecond."""
        return self.randrange(num_steps) * step + self.choice([0, 0, 0, 0, 1e-6, -1e-6])

    def doubles(self, table):
        return {
            name: self.choice(LEVELS)
            for name, data_type in column_types(table).items()
            if data_type == "double"
        }

    def payload(self):
        edge_values = [
            None,
            True,
            False,
            0,
            "nan",
            "-inf",
            " 26.5 ",
            "21,5",
            "",
            [1],
            {"raw": 1},
        ]
        typical_values = {
            "temperature": [26.5] * 30 + [20, 21],
            "humidity": [66, 70, 76.25, 80],
            "mq_rs": [5500, 7000.5, -1],
        }
        fields = {
            name: self.choice(edge_values if self.random() < 0.08 else values)
            for name, values in typical_values.items()
        }
        sampled_fields = dict(
            self.sample(sorted(fields.items()), self.choice([3, 3, 3, 2, 0]))
        )
        return self.choice(
            [sampled_fields] * 12
            + [json.dumps(sampled_fields)] * 3
            + [None, 7, True, "reboot", [sampled_fields]]
        )

    def spelled(self, value):
        return json.dumps(
            value, **self.choice([{}, {}, {"separators": (",", ":")}, {"indent": 1}])
        )

    def maybe_broken(self, value):
        text = self.spelled(value)
        return self.choice([text] * 20 + [None, "", "{" + text])

    def log_value(self, arrival_s):
        delay = self.choice(
            [0] * 12 + [600, 601, -600, -601, 17_999, 18_000, -17_999, -18_000]
        )
        envelope = {
            "device_id": self.choice(DEVICES),
            "payload": self.payload(),
            "timestamp": START_S + int(arrival_s) - delay,
        }
        if self.random() < 0.1:
            envelope[self.choice(["device_id", "timestamp", "relay"])] = self.choice(
                [None, "soon", 1.5]
            )
        return self.maybe_broken(envelope)

    def body(self, entity, method):
        values_by_type = {
            "string": DEVICES + ["new"],
            "number": [0, 20, 25.0, 26, 70, 76],
            "boolean": [True, False],
            "time": [
                "2025-03-11T04:00:00",
                "2025-03-11T01:05:00.5-03:00",
                "2025-03-11T04:05:00Z",
            ],
            "email": [f"person{number}@example.com" for number in range(12)],
            "null": [None],
        }
        fields = {}
        for field in entity.members:
            if self.random() < (0.98 if field.required and method == "POST" else 0.4):
                candidates = (
                    [self.parent()]
                    if entity.is_parent_member(field)
                    else field.choices or values_by_type[field.kind]
                )
                fields[field.name] = self.choice(
                    candidates if self.random() < 0.94 else [None, None, "5", 5]
                )
        return self.maybe_broken(fields)

    def request(self, number):
        entity = self.choice(ENTITIES)
        method = self.choices(["POST", "PATCH", "DELETE", "GET"], [30, 30, 1, 10])[0]
        target = self.choice([*IDS, *IDS, "01", " 1", "a", "person1@example.com"])
        if method == "GET":
            return request(
                number,
                method,
                self.choice([entity.name, "user_by_email", "device_updates"]),
                target,
            )
        return request(
            number,
            method,
            entity.name,
            None if method == "POST" else target,
            self.body(entity, method),
        )


def populate_tables(tables, seed):
    rng = RandomDataGenerator(seed)
    history = [
        make_history_entry(
            rng.choice(DEVICES),
            rng.randrange(-40, 90) * 60,
            rng.spelled(rng.payload()),
            delay,
        )
        for delay in rng.choices(
            [0, 600, 600.000001, -600, -601], [20, 1, 1, 1, 1], k=2_000
        )
    ]
    history += [
        make_history_entry("a", 6_000 - age, "{broken", age)
        for age in (0, 300, 301, 17_999, 18_000, START_S + 6_001)
    ]
    arrival_times = sorted(rng.second(300) for _ in range(900))
    log = [
        make_log_record(offset // 2, rng.log_value(arrival_s), arrival_s, offset % 2)
        for offset, arrival_s in enumerate(arrival_times)
    ]
    log += [
        {**record, "log_offset": 1_000 + index} for index, record in enumerate(log[::7])
    ] + log[::11]
    topics = [
        f"devices/{device_id}/{kind}"
        for device_id in DEVICES
        for kind in ("data", "hello")
    ] + ["devices/hello"]
    periods = [
        (start, start + rng.choice([300] * 6 + [0, -300, 3_000]))
        for start in rng.choices(range(-15_300, -9_000, 300), k=300)
    ]

    return tables.put(
        sensor_history=list(
            {
                (row["device_id"], row["epoch_s"], row["payload"]): row
                for row in history
            }.values()
        ),
        envelope_log=log,
        raw_messages=[
            make_message(
                seq, rng.choice(topics), arrival_s, rng.maybe_broken(rng.payload())
            )
            for seq, arrival_s in enumerate(sorted(rng.second(120) for _ in range(500)))
        ],
        commands=[
            {
                "command_id": key,
                "device_id": rng.choice(DEVICES),
                "issued_at": at(rng.second(120)),
            }
            for key in range(150)
        ],
        companies=[
            {"company_id": key, "company_name": DEVICES[index], "cnpj": str(key)}
            for index, key in enumerate(IDS)
        ],
        users=[
            {
                "user_id": key,
                "company_id": rng.parent(),
                "email": f"person{key}@example.com",
            }
            for key in IDS
        ],
        silos=[
            {
                "silo_id": key,
                "company_id": rng.parent(),
                "silo_name": rng.choice(DEVICES),
                **rng.doubles("silos"),
            }
            for key in IDS
        ],
        devices=[
            {
                "device_id": device_id,
                "silo_id": rng.parent(),
                "is_online": rng.random() < 0.5,
                "last_seen_at": seen_at,
            }
            for device_id, seen_at in zip(
                DEVICES[:-1], rng.choices([None, at(0), at(9_000)], k=7), strict=True
            )
        ],
        alerts=[
            {
                "alert_id": key,
                "silo_id": rng.parent(),
                "created_at": at(rng.second(40, 300) - 15_600),
                **rng.doubles("alerts"),
            }
            for key in range(-5, 150)
        ],
        stored_metrics=[
            {
                "metric_id": key,
                "silo_id": rng.parent(),
                "period_start": at(start),
                "period_end": at(end),
                **rng.doubles("stored_metrics"),
            }
            for key, (start, end) in enumerate(periods, -5)
        ],
        spoilage_samples=[
            {
                "sample_id": key,
                "spoiled": rng.choice([0, 0, 1, 2, None]),
                **rng.doubles("spoilage_samples"),
            }
            for key in range(400)
        ],
        api_requests=[rng.request(number) for number in range(-500, 9_000, 10)],
    )
