"""Bike counts read from the payload: the pattern shortcut for the feed's
usual shape gives exactly what the JSON parser gives, on usual payloads
and on every kind of odd one."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationflow.functions import payload_count, payload_elements, whole_number

ODD_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    '[{"mechanical": 3}, {"ebike": 2}]',
    '[{"mechanical":3},{"ebike":2}]',
    '[{"mechanical": 3}, {"ebike": 2}]\n',
    '  [{"mechanical": 3}, {"ebike": 2}]',
    '[{"mechanical":  3}, {"ebike": 2}]',
    '[{"mechanical": 3} , {"ebike": 2}]',
    '[{"ebike": 2}, {"mechanical": 3}]',
    '[{"mechanical": 3}]',
    '[{"mechanical": 3}, {"ebike": 2}, {"scooter": 1}]',
    '[{"mechanical": "3"}, {"ebike": "2"}]',
    '[{"mechanical": 03}, {"ebike": 2}]',
    '[{"mechanical": -1}, {"ebike": -0}]',
    '[{"mechanical": 2.0}, {"ebike": 2.5}]',
    '[{"mechanical": 1e2}, {"ebike": 2}]',
    '[{"mechanical": 99999999999999999999}, {"ebike": 2}]',
    '[{"mechanical": 9223372036854775807}, {"ebike": 9223372036854775808}]',
    '[{"mechanical": 3, "mechanical": 4}, {"ebike": 2}]',
    '[{"mechanical": 3}, {"ebike": 2}',
    '[{"mechanical": 3}, {"ebike": 2}]]',
    '[{"mechanical": 3}, {"ebike": 2}]x',
    '[{"mechani',
    '[{"Mechanical": 3}, {"ebike": 2}]',
    '[{"mechanical": null}, {"ebike": 2}]',
    '[{"mechanical": true}, {"ebike": 2}]',
    '{"mechanical": 3, "ebike": 2}',
    '[3, 2]',
]

integers = st.one_of(
    st.integers(-5, 40).map(str),
    st.integers(0, 10**21).map(str),
    st.sampled_from(["0", "-0", "00", "01", "1.0", "1e1", '"7"', "null", "true"]),
)
usual_payloads = st.builds(
    lambda m, e, a, b, c: f'[{{"mechanical":{a}{m}}},{b}{{"ebike":{c}{e}}}]',
    integers,
    integers,
    st.sampled_from(["", " ", "  "]),
    st.sampled_from(["", " ", "\t"]),
    st.sampled_from(["", " "]),
)


def _json_count(payload, position, key):
    """The count through the JSON parser alone."""
    element = F.get(payload_elements(payload), position)
    return whole_number(F.get_json_object(element, f"$.{key}"))


def _assert_same(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    p = F.col("p")
    got = df.select(
        "p",
        payload_count(p, 0, "mechanical").alias("m"),
        payload_count(p, 1, "ebike").alias("e"),
        _json_count(p, 0, "mechanical").alias("m_json"),
        _json_count(p, 1, "ebike").alias("e_json"),
    ).collect()
    for row in got:
        assert (row.m, row.e) == (row.m_json, row.e_json), row


def test_odd_payloads_match_the_parser(spark):
    _assert_same(spark, ODD_PAYLOADS)


def test_usual_payloads_are_read_by_position(spark):
    df = spark.createDataFrame(
        [('[{"mechanical": 11}, {"ebike": 3}]',), ('[{"mechanical":0},{"ebike":0}]',)], "p string"
    )
    rows = df.select(
        payload_count("p", 0, "mechanical").alias("m"), payload_count("p", 1, "ebike").alias("e")
    ).collect()
    assert [(r.m, r.e) for r in rows] == [(11, 3), (0, 0)]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(usual_payloads, min_size=1, max_size=30))
def test_generated_payloads_match_the_parser(spark, payloads):
    _assert_same(spark, payloads)
