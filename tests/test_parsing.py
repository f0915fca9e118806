"""Fuzz tests comparing the parsing functions with Python's standard library on randomly corrupted values."""

import json
import random
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow as pa

from claimlake.functions.parsing import (
    json_field_types,
    parse_json_object,
    parse_money,
    parse_timestamp,
)
from tests.results import collect_as_dict

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}
JSON_LINES = [
    '{"id":"C1","amount":12.5,"note":"a, b: c","last":"x"}',
    '{"id": "C\\u00e9\\"", "tags": ["a", null], "extra": {"id": true}, "last": "}"}',
]


def corrupt_texts(texts, alphabet, count=4000):
    rng = random.Random(3)

    def corrupt(text):
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            suffix = text[pos + rng.choice([0, 1, 1, 1, len(text)]) :]
            text = text[:pos] + rng.choice(["", *alphabet]) + suffix
        return text

    return sorted({corrupt(rng.choice(texts)) for _ in range(count)})


def evaluate_on_texts(spark, texts, expression):
    return collect_as_dict(
        spark.createDataFrame(pa.table({"text": texts})), "text", expression
    )


def as_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parse_money_matches_python_decimal(spark):
    def get_expected(text):
        try:
            amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return amount if abs(amount) < 10**16 else None

    texts = corrupt_texts(
        ["12.345", "-0.005", "1.25E3", "9999999999999999.994", "0"], "0159.eE+- ,"
    )
    assert evaluate_on_texts(spark, texts, parse_money("text")) == {
        text: get_expected(text) for text in texts
    }


def test_parse_timestamp_matches_python_datetime(spark):
    iso_pattern = re.compile(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-](0\d|1[0-7])(:?[0-5]\d)?)?)?"
    )

    def get_expected(text):
        try:
            parsed = datetime.fromisoformat(iso_pattern.fullmatch(text.strip())[0])
        except (TypeError, ValueError):
            return None
        tz_aware = parsed.replace(tzinfo=parsed.tzinfo or timezone.utc)
        return (
            tz_aware - datetime.fromtimestamp(0, timezone.utc)
        ) // datetime.resolution

    valid_timestamps = [
        "2024-02-29 23:59:59",
        "2000-01-05T08:00:00.123456+05:30",
        "2024-01-05T08:00Z",
    ]
    texts = corrupt_texts(valid_timestamps, "0169:-. ")
    actual = evaluate_on_texts(spark, texts, f"unix_micros({parse_timestamp('text')})")
    assert actual == {text: get_expected(text) for text in texts}


def test_parse_json_object_accepts_only_well_formed_objects(spark):
    texts = corrupt_texts(JSON_LINES, '{}[]",:\\ x1')
    actual = evaluate_on_texts(
        spark,
        texts,
        f"{parse_json_object('text', 'id string, note string, last string')}.last",
    )
    assert actual == {text: (as_object(text) or {}).get("last") for text in texts}


def test_json_field_types_matches_python_json(spark):
    def get_expected(text):
        if (fields := as_object(text)) is None:
            return None
        return [
            (name, JSON_TYPES.get(type(value), "null"))
            for name, value in fields.items()
        ]

    texts = corrupt_texts(JSON_LINES, '{}[]",:\\ x1\t')
    assert evaluate_on_texts(spark, texts, json_field_types("text")) == {
        text: get_expected(text) for text in texts
    }
