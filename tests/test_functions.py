"""Tests that compare column functions with plain Python reference results."""

import json
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, unix_millis

from shufflescope.functions import fields, labels, times, units
from shufflescope.functions.columns import floor_div
from shufflescope.functions.documents import parse_json_array, parse_json_object
from shufflescope.operators.parsing import with_pair
from shufflescope.session import session_settings
from shufflescope.sources.literals import create_dataframe
from tests.support.awkward import EDGE_CASE_NUMBERS, MALFORMED_DOCUMENTS
from tests.support.labs import field_of, pair_of

_FIELDS = (
    st.sampled_from(EDGE_CASE_NUMBERS)
    | st.integers(-(2**32), 2**32).map(str)
    | st.text("0123456789+- .", max_size=4)
)
_LINES = st.lists(st.lists(_FIELDS, max_size=5).map(",".join), min_size=40, max_size=40)


def evaluate(spark, values, expression, data_type="STRING"):
    df = create_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(lines=_LINES)
def test_int_field_and_pair_parsing_matches_reference(spark, ansi, lines):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_fields = evaluate(
            spark,
            lines,
            array(*(fields.parse_int_field(col("x"), index) for index in range(3))),
        )
        pairs = with_pair(
            create_dataframe(spark, [(line,) for line in lines], "line STRING")
        ).collect()
    assert parsed_fields == [
        [field_of(line, index) for index in range(3)] for line in lines
    ]
    assert [None if None in (row.k, row.v) else (row.k, row.v) for row in pairs] == [
        pair_of(line) for line in lines
    ]


def test_parses_and_formats_run_names(spark):
    names = [
        "Bench-sort-sort-skew-64m",
        "Other-hash-reduce-2m",
        "Bench-group",
        "Bench-hash-sort-2m\n",
        None,
    ]
    assert evaluate(spark, names, array(*labels.parse_run_labels(col("x")))) == [
        ["sort", "sort-skew", "64m"],
        ["hash", "reduce", "2m"],
        *[[None] * 3] * 3,
    ]
    assert evaluate(spark, ["group"], labels.run_name(col("x"))) == ["Bench-group"]


def test_parses_and_formats_size_tags(spark):
    tags = ["64m", "48", "m1m6", "007m", "12M", "500k", "m", "-1m", "1234567890m", None]
    assert evaluate(spark, tags, labels.parse_size_tag(col("x"))) == [
        64,
        48,
        16,
        7,
        *[None] * 6,
    ]
    assert evaluate(spark, [8], labels.size_label(col("x")), "INT") == ["8m"]


def test_gmt_timestamp_parsing_is_strict_and_exact(spark):
    start = times.to_gmt_timestamp(lit("2025-12-07T09:34:25.621GMT"))
    valid = ["2025-12-07T09:36:54.457GMT", "2025-12-07T09:34:25.621GMT"]
    invalid = [
        "1969-12-31T23:59:59.999GMT",
        "2026-02-29T00:00:00.000GMT",
        "2026-01-01T24:00:00.000GMT",
    ]
    invalid += [
        "2026-06-30T23:59:60.000GMT",
        "2026-01-01T00:00:00GMT",
        "2026-01-01T00:00:00.000Z",
        "unknown",
        None,
    ]
    elapsed = evaluate(
        spark,
        valid + invalid,
        times.elapsed_seconds(start, times.to_gmt_timestamp(col("x"))),
    )
    assert elapsed == [148.836, 0.0] + [None] * len(invalid)


def test_gmt_timestamps_round_trip(spark):
    epoch_millis = [-1, 0, 1_773_065_131_250, None]
    formatted = evaluate(
        spark, epoch_millis, times.format_gmt_timestamp(col("x")), "BIGINT"
    )
    assert formatted == [
        "1969-12-31T23:59:59.999GMT",
        "1970-01-01T00:00:00.000GMT",
        "2026-03-09T14:05:31.250GMT",
        None,
    ]
    assert (
        evaluate(spark, formatted, unix_millis(times.to_gmt_timestamp(col("x"))))
        == epoch_millis
    )


def test_utc_day_and_floor_div_round_towards_negative_infinity(spark):
    days = evaluate(spark, [-1, 0, 86_399_999], times.utc_day(col("x")), "BIGINT")
    assert days == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]
    numbers = [-7, 7, 2**62 + 1]
    assert evaluate(spark, numbers, floor_div(col("x"), 3), "BIGINT") == [
        number // 3 for number in numbers
    ]


def test_to_mib_rounds_half_to_even(spark):
    assert evaluate(
        spark, [65_536, 196_608, 65_537], units.to_mib(col("x"), 3), "BIGINT"
    ) == [0.062, 0.188, 0.063]
    assert evaluate(spark, [65_536], units.to_mib(col("x")), "BIGINT") == [0.0625]


def json_kind(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return type(json.loads(text, parse_constant=reject_constant))
    except (TypeError, ValueError):
        return None


def test_parses_only_well_formed_json(spark):
    # Synthetic malformed input: every substring and every single-character deletion of a valid document.
    valid_json = json.dumps(
        [{"a": 1, "b": {"c": [1.5, "x\\"]}, "d": None}, {"a": 2, "e": [{}]}]
    )
    texts = [
        valid_json[start:end]
        for start in range(len(valid_json))
        for end in range(start, len(valid_json) + 1)
    ]
    texts += [
        valid_json[:index] + valid_json[index + 1 :] for index in range(len(valid_json))
    ]
    texts += [
        *MALFORMED_DOCUMENTS,
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        "[{},]",
        ' \n{"a": 1}\r\n',
        "/**/{}",
    ]
    is_parsed = array(
        parse_json_object("x", "STRUCT<a: INT>").isNotNull(),
        parse_json_array("x", "STRUCT<a: INT>").isNotNull(),
    )
    for text, parsed_flags in zip(texts, evaluate(spark, texts, is_parsed)):
        assert parsed_flags == [json_kind(text) is dict, json_kind(text) is list], text


def test_json_parsing_rejects_bracket_injection(spark):
    # Synthetic malformed input that tries to break out of any wrapper the parser adds around a document.
    rng = random.Random(1)
    fragments = [
        "[",
        "]",
        "]",
        "{",
        "}",
        ",",
        ',"x":',
        ',"content":',
        ',"closed":true',
        '"content":',
        "[1",
        "null",
        "{}",
    ]
    prefixes = ['{"a": 1}', '[{"a": 1}]', '{"a": [1', '{"a": "x"}', ""]
    suffixes = [
        '],"x":[1',
        '],"content":[{}',
        '],"closed":true}',
        ']},"x":{"content":[{}',
        "]}}",
        ',"x":[',
    ]
    texts = [prefix + suffix for prefix in prefixes for suffix in suffixes]
    texts += [
        rng.choice(prefixes) + "".join(rng.choices(fragments, k=rng.randint(0, 6)))
        for _ in range(8000)
    ]
    is_parsed = array(
        parse_json_object("x", "STRUCT<a: INT>").isNotNull(),
        parse_json_array("x", "STRUCT<a: INT>").isNotNull(),
    )
    for text, parsed_flags in zip(texts, evaluate(spark, texts, is_parsed)):
        assert parsed_flags == [json_kind(text) is dict, json_kind(text) is list], text


def test_json_parsing_tolerates_field_type_mismatches(spark):
    objects = evaluate(
        spark,
        ['{"a": "x", "b": 2}', '{"A": 1}'],
        parse_json_object("x", "STRUCT<a: INT, b: INT>"),
    )
    assert [tuple(row) for row in objects] == [(None, 2), (None, None)]
    assert evaluate(
        spark, ['[1, {"a": 2}, null]'], parse_json_array("x", "STRUCT<a: INT>")["a"]
    ) == [[None, 2, None]]
