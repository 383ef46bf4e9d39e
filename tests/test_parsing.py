"""Landed text that is odd but possible: made-up events with numbers, strings and brackets where few expect them."""

import json

import pytest

from changelane.functions.numbers import at_scale
from changelane.operators import inspect as I
from changelane.operators.envelopes import decode_decimal_members
from changelane.sources.config import ColumnScale
from pyspark.sql import functions as F

LONG = "12345678901234567890123456789012345678901234567890.50"
NOT_EVENTS = ['{"op":"c"}{"op":"d"}', '{"op":"c"} {"op":"d"}', '{"op":"c"},{"op":"d"}', '{"op":"c"} junk }', '{"op":"c"}}', '{"a":1}],[{}',
              '{"a":01}', '{"a":1.}', '{"a":+1}', '{"a":1.2.3}', '{"a":1e}', "{'op':'c'}", "", "null", "[1]", "5", '"x"', '{"a":"1', None]


def logged(spark, values):
    return spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], "seq long, landed_at timestamp, value string")


def test_numbers_stay_as_written(spark):
    image = ('{"id":1.50,"a":1e2,"b":' + LONG + ',"c":-0,"d":{"e":1.50,"f":"x \\" 2.50","g":[1.0,"3.0"]},"h":"1.50","i":true,"j":null,"k":-1.5E-7,'
             '"l":"tab\\t 7, 8.0 ","m":0}')
    got = I.row_image(logged(spark, ['{"after":' + image + "}", '{"before": ' + image + "}\n"])).collect()
    want = {"id": "1.50", "a": "1e2", "b": LONG, "c": "-0", "d": '{"e":1.50,"f":"x \\" 2.50","g":[1.0,"3.0"]}', "h": "1.50", "i": "true",
            "j": None, "k": "-1.5E-7", "l": "tab\t 7, 8.0 ", "m": "0"}
    assert [(r.side, r.image) for r in got] == [("after", want), ("before", want)]


def test_only_single_objects_are_events(spark):
    rows = I.parse_envelope(logged(spark, [*NOT_EVENTS, "{}", ' {"op":"c"}\r\n', '{"op":"c","source":"x","after":[1.0],"before":{}}'])).collect()
    assert [r.is_event for r in rows] == [False] * len(NOT_EVENTS) + [True] * 3
    assert (rows[-1].has_source, rows[-1].has_after, rows[-1].has_before) == (False, False, True)


def test_positions_are_json_integers(spark):
    values = ['{"source":{"pos":154,"row":2}}', '{"source":{"pos":"154","row":"2"}}', '{"source":{"pos":"154","row":2}}', '{"source":{"pos":1.0,"row":1e1}}',
              '{"source":{"pos":true}}', '{"source":{"pos":99999999999999999999,"row":5000000000}}']
    got = [(r.source_pos, r.source_row) for r in I.parse_envelope(logged(spark, values)).collect()]
    assert got == [(154, 2), (None, None), (None, 2), (None, None), (None, None), (None, None)]


@pytest.mark.parametrize("number, scale, want", [
    ("12.999", 2, "13.00"), ("12.994", 2, "12.99"), ("-12.995", 2, "-13.00"), ("99.999", 2, "100.00"), ("7", 3, "7.000"), ("0.5", 0, "1"), ("-0.001", 2, "0.00"),
    ("1e2", 2, "100.00"), ("9" * 45 + ".95", 1, "1" + "0" * 45 + ".0"), (LONG, 2, LONG), (LONG, 4, LONG + "00"), ("-2.5e-1", 2, "-0.25"),
])
def test_numbers_at_a_scale(spark, number, scale, want):
    assert spark.range(1).select(at_scale(F.lit(number), F.lit(scale))).first()[0] == want


def test_decimal_members_may_be_numbers_of_any_length(spark):
    value = '{"source":{"db":"crm","table":"crm_student"},"after":{"deposit":' + LONG + '},"before":{"deposit":"BOI="}}'
    scales = [ColumnScale("crm", "crm_student", "deposit", 60, 2)]
    got = decode_decimal_members(logged(spark, [value, value + "x", None]), scales).collect()
    assert {(r.seq, r.side, r.value) for r in got} == {(0, "after", LONG), (0, "before", "12.50")}
