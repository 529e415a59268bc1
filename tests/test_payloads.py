"""Reading payloads, topics and log records. The broken texts are made up for the tests."""

import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from siloscope.functions import json_values, plain_json, routing
from siloscope.functions.calibration import co2_ppm, legacy_co2_ppm
from siloscope.operators import envelopes, history, messages, quality
from siloscope.operators.readings import MEASURES, parse_readings
from siloscope.session import create_small_dataframe
from tests.support import (
    START,
    START_S,
    assert_same_rows,
    collect_as_dicts,
    make_history_entry,
    make_envelope,
    make_dataframe,
    make_message,
    make_log_record,
    request,
    values,
)


def evaluate_expression(spark, kind, inputs, expression):
    rows = create_small_dataframe(spark, enumerate(inputs), f"number INT, value {kind}")
    return [
        result
        for _, result in values(
            rows.withColumn("result", expression(col("value"))), "number", "result"
        )
    ]


def test_both_calibration_curves(spark):
    ohms = [
        1040.0,
        5000.0,
        5500.0,
        7000.0,
        10400.0,
        0.0,
        -1.0,
        None,
        math.nan,
        math.inf,
    ]
    assert (
        evaluate_expression(spark, "DOUBLE", ohms, co2_ppm)
        == [37275.94, 886.69, 706.67, 397.97, 155.05] + [None] * 5
    )
    assert (
        evaluate_expression(spark, "DOUBLE", ohms, legacy_co2_ppm)
        == [11738.98, 151.82, 116.6, 59.8, 19.98] + [None] * 5
    )
    assert evaluate_expression(
        spark, "DOUBLE", [14000.0], lambda value: co2_ppm(value, 2080)
    ) == [397.97]
    with pytest.raises(ValueError, match="positive"):
        co2_ppm(lit(1.0), 0)


TEMPERATURE_CASES = {
    '{"temperature": 24.5}': 24.5,
    '{"temperature":-127}': -127.0,
    ' { "temperature" :\n 2.45e1 } ': 24.5,
    '{"temper\\u0061ture": 7}': 7.0,
    '{"temperature": "24.5"}': 24.5,
    '{"temperature": " +.5e1 "}': 5.0,
    '{"temperature": "nan"}': math.nan,
    '{"temperature": "-Infinity"}': -math.inf,
    '{"temperature": true}': 1.0,
    '{"temperature": false}': 0.0,
    '{"temperature": 1, "temperature": 2}': 2.0,
    '{"temperature": 1, "tags": [], "temperature": 2}': 2.0,
    '{"temperature": 3, "probe": {"temperature": 9}}': 3.0,
    '"{\\"temperature\\": 24.5}"': 24.5,
    **dict.fromkeys(
        f'{{"temperature": {text}}}'
        for text in ('"true"', '"21,5"', '"1d"', '"0x1p3"', '""', "null", "[1]")
    ),
    '{"temperature": {"raw": 1}}': None,
    '{"Temperature": 1}': None,
    '{"air_temperature": 1}': None,
    '{"probe": {"temperature": 9}}': None,
    '{"note": "\\"temperature\\": 9"}': None,
    '{"temperature": 1, "humidity":': None,
    '{"temperature": 1, "humidity": "\\q}': None,
    '{"temperature": 01}': None,
    "{'temperature': 1}": None,
    '[{"temperature": 1}]': None,
    json.dumps(json.dumps('{"temperature": 1}')): None,
    '"oops"': None,
    "": None,
}


def test_a_temperature_in_every_spelling(spark):
    stored = make_dataframe(
        spark,
        "sensor_history",
        [make_history_entry("a", 0, text) for text in TEMPERATURE_CASES],
    )
    expected = [
        {"payload": text, "temperature": value}
        for text, value in TEMPERATURE_CASES.items()
    ]
    assert_same_rows(collect_as_dicts(parse_readings(stored)), expected)


def test_huge_and_deeply_nested_payloads_are_read_whole_or_not_at_all(spark):
    wide = {f"m{number}": number for number in range(50_000)}
    payloads = [
        json.dumps({**rest, "temperature": 7})
        for rest in (wide, {"log": "x" * 2**21}, {"log": 'é"' * 2**19})
    ]
    payloads += [json.dumps(payloads[0]), '{"temperature": 7, "a": ' + "[" * 50_000]
    log = [
        make_log_record(
            number, f'{{"device_id": "a", "payload": {text}, "timestamp": 1}}'
        )
        for number, text in enumerate(payloads)
    ]
    decoded = parse_readings(
        envelopes.decode(make_dataframe(spark, "envelope_log", log))
    )
    stored = parse_readings(
        make_dataframe(
            spark,
            "sensor_history",
            [make_history_entry("a", *numbered) for numbered in enumerate(payloads)],
        )
    )
    assert (
        values(decoded, "temperature")
        == values(stored, "temperature")
        == [None, 7, 7, 7, 7]
    )


def to_float_or_none(value):
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


names = st.sampled_from([*MEASURES, "n", "probe", 'say "hi"'])
json_scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-200, 20_000),
    st.floats(-1e9, 1e9),
    st.text('012.e- ,:{}"\\é', max_size=4),
)
json_objects = st.dictionaries(
    names,
    st.one_of(
        json_scalars,
        st.dictionaries(names, json_scalars),
        st.lists(json_scalars, max_size=2),
    ),
)
json_format_options = st.sampled_from(
    [{}, {"separators": (",", ":")}, {"ensure_ascii": False}, {"indent": 1}]
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=["large_base_example"],
)
@given(
    st.lists(
        st.tuples(json_objects, json_format_options, st.booleans()),
        min_size=60,
        max_size=60,
    )
)
def test_measures_agree_with_a_json_parser(spark, cases):
    rows, expected = [], []
    for second, (payload, spelling, is_wrapped) in enumerate(cases):
        text = json.dumps(payload, **spelling)
        rows.append(
            make_history_entry("a", second, json.dumps(text) if is_wrapped else text)
        )
        expected.append(
            {
                "epoch_s": START_S + second,
                **{name: to_float_or_none(payload.get(name)) for name in MEASURES},
            }
        )
    assert_same_rows(
        collect_as_dicts(parse_readings(make_dataframe(spark, "sensor_history", rows))),
        expected,
    )


def test_skipping_the_parser_never_changes_a_result(spark):
    draw = random.Random(0)

    def number():
        digits = "".join(draw.choices("0019", k=draw.randint(1, 9)))
        return (
            draw.choice(["", "-"])
            + digits
            + draw.choice(
                ["", "." + "".join(draw.choices("0057", k=draw.randint(1, 8)))]
            )
        )

    def value():
        return draw.choice(
            [number()] * 6
            + ["null", '"a b"', '", "', '"/:{"', '"\\/"', '"é"', f'{{"x": {number()}}}']
        )

    objects = [
        f'{{"a": {value()},{draw.choice(["", " "])}"b":{value()}}}'
        for _ in range(4_000)
    ]
    payloads = create_small_dataframe(
        spark,
        [(text,) for text in objects + [json.dumps(text) for text in objects]],
        "text STRING",
    )
    text = col("text")
    assert (
        payloads.filter(
            text.rlike(rf"\A(?:{plain_json.CANONICAL_VALUE_PATTERN})\z")
            & text.startswith("{")
        ).count()
        > 200
    )

    # A leading space is all it takes to send text through the parser.
    def spellings(lead):
        sent = concat(
            lit(lead + '{"device_id": "é: 1", "payload": '),
            text,
            lit(', "timestamp": 17}'),
        )
        log = payloads.withColumns(
            {"record_value": sent.cast("binary"), "arrived_at": lit(START)}
        )
        decoded = envelopes.decode(log).withColumns(
            {
                spell.__name__: spell(concat(lit(lead), text))
                for spell in (json_values.compact, json_values.as_sent)
            }
        )
        return values(
            decoded,
            "text",
            "status",
            "device_id",
            "epoch_s",
            "compact",
            "payload",
            "as_sent",
        )

    parsed = spellings(" ")
    assert spellings("") == parsed
    assert all(payload == as_sent for *_, payload, as_sent in parsed)


def test_compact_json_ignores_spacing_but_not_order_or_kind(spark):
    spelled = {
        '{ "b" : [1, 2.50],\n"a": "x y" }': '{"b":[1,2.5],"a":"x y"}',
        ' "{\\"a\\": 1}" ': '"{\\"a\\": 1}"',
        '"null"': '"null"',
        "null": "null",
        "1.0": "1.0",
        **dict.fromkeys(["", "1,2", '{"a":1} x', "{'a':1}", "[1,]", "NaN", None]),
    }
    assert evaluate_expression(spark, "STRING", spelled, json_values.compact) == list(
        spelled.values()
    )


def test_only_exact_topics_are_routed(spark):
    routed = {
        "devices/A/data": "A",
        "devices//data": "",
        "devices/a:b c/data": "a:b c",
        "devices/A/hello": "A",
    }
    stray = [
        "devices",
        "devices/data",
        "devices/A",
        "Devices/A/data",
        "/devices/A/data",
        "devices/A/B/data",
    ]
    stray += [
        "devices/A/data/",
        "devices/A/data\n",
        "devices/A/DATA",
        "devices/A/commands",
    ]
    landed = make_dataframe(
        spark,
        "raw_messages",
        [make_message(seq, topic, 0) for seq, topic in enumerate([*routed, *stray])],
    )
    assert (
        dict(
            values(
                messages.filter_device_messages(landed, "data", "hello"),
                "topic",
                "device_id",
            )
        )
        == routed
    )


def test_a_key_gives_back_the_whole_device_id(spark):
    def there_and_back(device_id):
        return routing.device_id_from_key(
            routing.history_key(device_id), routing.HISTORY_PREFIX
        )

    assert evaluate_expression(spark, "STRING", ["0A:1B", ""], there_and_back) == [
        "0A:1B",
        "",
    ]


def test_a_payload_cannot_forge_its_envelope(spark):
    payloads = [
        '{"n": 1}',
        "null",
        '"text"',
        '1,"device_id":"other"',
        '1] ,"device_id":"other"',
        "",
        None,
    ]
    landed = make_dataframe(
        spark,
        "raw_messages",
        [
            make_message(seq, 'devices/"é\\/data', 1.9, text)
            for seq, text in enumerate(payloads)
        ],
    )
    wrapped = [
        json.loads(text) if text else reason
        for _, text, reason in values(
            messages.build_envelopes(landed), "seq", "envelope", "reason"
        )
    ]
    forwarded = [
        make_envelope('"é\\', 1, payload) for payload in ({"n": 1}, None, "text")
    ]
    assert wrapped == [*forwarded, "not_json", "not_json", "no_payload", "no_payload"]


def test_numbers_and_escapes_keep_their_spelling_through_bridge_and_decoder(spark):
    kept = {
        "1e400": "1e400",
        " 12345678901234567890.5\n": "12345678901234567890.5",
        '{ "t" : 30.50, "u": ["\\u00e9 \\" é", -0.0], "payload": 1}': (
            '{"t":30.50,"u":["\\u00e9 \\" é",-0.0],"payload":1}'
        ),
        '"\\/,\\"timestamp\\":1}"': '"\\/,\\"timestamp\\":1}"',
        json.dumps({f"m{number}": "\n" for number in range(20_000)}): None,
    }
    landed = make_dataframe(
        spark,
        "raw_messages",
        [make_message(seq, "devices/a/data", 0, text) for seq, text in enumerate(kept)],
    )
    decoded = envelopes.decode(
        messages.to_log_records(messages.build_envelopes(landed))
    )
    expected = [text or sent.replace(" ", "") for sent, text in kept.items()]
    assert [
        payload for _, payload in values(decoded, "log_offset", "payload")
    ] == expected


def test_a_payload_is_found_among_other_members(spark):
    expected = {
        '{"timestamp": 1, "v": "\\"payload\\":0", "payload": [1.50], "w": null}': "[1.50]",
        '{"meta": {"payload": 0}, "payload": [1.5]}': "[1.5]",
        '{"payload": [1.5], "meta": {"a": 1}}': "[1.5]",
    }
    log = make_dataframe(
        spark,
        "envelope_log",
        [make_log_record(offset, text) for offset, text in enumerate(expected)],
    )
    assert [
        payload for _, payload in values(envelopes.decode(log), "log_offset", "payload")
    ] == list(expected.values())


def test_the_legacy_bridge_adds_an_estimate_and_keeps_the_rest(spark):
    estimates = [
        (7000, 59.8),
        (True, pytest.approx(116.6020682 * 5500**2.7690348537, rel=1e-13)),
        ("7000", None),
        (-5, None),
        ([0], None),
    ]
    cases = [
        ({"co2_ppm": 1, "mq_rs": ohms, "z": {"é": None}}, {"co2_ppm": ppm})
        for ohms, ppm in estimates
    ]
    cases += [
        ({"co2_ppm": 1, "mq_rs": nothing}, {})
        for nothing in (None, False, 0, 0.0, "", [], {})
    ] + [({}, {})]
    landed = [
        make_message(seq, "devices/A/data", 0, json.dumps(payload))
        for seq, (payload, _) in enumerate(cases)
    ]
    wrapped = messages.build_legacy_envelopes(
        make_dataframe(
            spark,
            "raw_messages",
            [*landed, make_message(99, "devices/A/data", 0, "[1]")],
        )
    )
    *sent, refused = values(wrapped, "seq", "envelope", "enriched", "reason")
    for (payload, added), (_, text, enriched, _) in zip(cases, sent, strict=True):
        assert json.loads(json.loads(text)["payload"]) == {**payload, **added}
        assert enriched == bool(added)
    assert refused[-1] == "not_json_object"


def test_each_bad_record_is_isolated_with_its_reason(spark):
    statuses = {
        b'{"device_id": "\xff"}': "not_utf8",
        **dict.fromkeys(
            [
                None,
                "",
                "{broken",
                "{'device_id': 'a'}",
                '{"device_id": "a", "payload": "\\q}',
            ],
            "not_json",
        ),
        **dict.fromkeys(["[{}]", "null", "7", '"ping"'], "not_object"),
        **dict.fromkeys(['{"device_id": 7}', '{"device_id": ["a"]}'], "bad_field"),
        **{
            f'{{"timestamp": {text}}}': "bad_field"
            for text in ('"7"', "7.0", "7e2", "-1", "253402300800", "true", "9" * 30)
        },
        **dict.fromkeys(
            [
                '{"timestamp": 0}',
                ' {"timestamp": 253402300799}',
                '{"Timestamp": "soon"}',
            ],
            "ok",
        ),
    }
    decoded = envelopes.decode(
        make_dataframe(
            spark,
            "envelope_log",
            [make_log_record(*numbered) for numbered in enumerate(statuses)],
        )
    )
    assert [status for _, status in values(decoded, "log_offset", "status")] == list(
        statuses.values()
    )
    assert values(
        envelopes.get_quarantined_records(decoded), "log_offset", "record_value"
    )[0] == (0, b'{"device_id": "\xff"}')


def test_envelope_defaults_and_payload_kinds(spark):
    expected = {
        "{}": ("unknown", START_S + 5, "object", "{}"),
        '{"device_id": null, "payload": null, "timestamp": null}': (
            "unknown",
            START_S + 5,
            "object",
            "{}",
        ),
        '{"device_id": " A", "payload": {"b": 1, "a": 2}, "timestamp": 9}': (
            " A",
            9,
            "object",
            '{"b":1,"a":2}',
        ),
        '{"device_id": "", "payload": "{}", "timestamp": 9}': ("", 9, "string", '"{}"'),
        '{"p\\u0061yload": "true", "timestamp": 9}': ("unknown", 9, "string", '"true"'),
        '{"payload": {"payload": "x"}, "timestamp": 9}': (
            "unknown",
            9,
            "object",
            '{"payload":"x"}',
        ),
        '{"payload": false, "timestamp": 9}': ("unknown", 9, "boolean", "false"),
    }
    log = make_dataframe(
        spark,
        "envelope_log",
        [make_log_record(offset, text, 5.9) for offset, text in enumerate(expected)],
    )
    with_kind = envelopes.decode(log).withColumn(
        "payload_kind", json_values.kind(col("payload"))
    )
    decoded = values(
        with_kind, "log_offset", "device_id", "epoch_s", "payload_kind", "payload"
    )
    assert [row[1:] for row in decoded] == list(expected.values())


def test_the_last_arrival_wins_even_if_it_is_older(spark):
    older = make_log_record(2, make_envelope("a", 10, {"humidity": 60}), 31)
    log = make_dataframe(
        spark,
        "envelope_log",
        [
            make_log_record(1, make_envelope("a", 30, {"temperature": 20}), 30),
            older,
            older,
        ],
    )
    states = envelopes.last_state(log)
    assert values(
        states, "log_offset", "temperature", "humidity", "updates", "is_stale"
    ) == [(2, None, 60.0, 2, True)]


def test_a_client_hears_only_its_device_and_only_from_its_subscription_on(spark):
    sent = [
        ("a", 9.999999),
        ("a", 10),
        ("a", 10.000001),
        ("a", 30),
        ("A", 30),
        ("a:b", 30),
    ]
    log = [
        make_log_record(offset, make_envelope(name, 1, {}), second)
        for offset, (name, second) in enumerate(sent)
    ]
    asked = make_dataframe(
        spark,
        "api_requests",
        [request(second, "GET", "device_updates", "a") for second in (10, 20)],
    )
    arrivals = envelopes.extract_envelopes(make_dataframe(spark, "envelope_log", log))
    heard = envelopes.filter_subscribed_envelopes(
        arrivals, envelopes.get_subscriptions(asked)
    )
    assert values(heard, "log_offset") == [1, 2, 3]


def test_a_chart_point_needs_both_members_but_not_their_values(spark):
    both = {"temperature": 20, "humidity": None}
    payloads = [
        both,
        {**both, "tags": []},
        {"temperature": 20},
        json.dumps(json.dumps(both)),
    ]
    points = history.extract_chart_points(
        make_dataframe(
            spark,
            "sensor_history",
            [make_history_entry("a", *numbered) for numbered in enumerate(payloads)],
        )
    )
    assert values(points, "ts_ms", "temperature", "humidity") == [
        ((START_S + second) * 1000, 20.0, None) for second in (0, 1)
    ]


def test_the_census_counts_a_repeated_member_once(spark):
    payloads = ['{"a": 1, "a": "x", "\\u0062": null}', '"{\\"a\\": \\"1\\"}"', "[1]"]
    census = quality.profile_payload_fields(
        make_dataframe(
            spark,
            "sensor_history",
            [make_history_entry("d", 0, text) for text in payloads],
        )
    )
    assert values(census, "member_name", "json_kind", "entries", "legacy_entries") == [
        ("a", "string", 2, 1),
        ("b", "null", 1, 0),
    ]
