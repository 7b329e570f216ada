"""Tests for request and form parsing. All inputs are synthetic, many deliberately malformed."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cohortwise.functions.numbers import round_to_tenth
from cohortwise.models.trees import Node, TreeEnsembleModel
from cohortwise.operators import scoring
from tests.support import get_physical_plan

FIELDS = {"x": "double", "n": "int"}

# Predicts the positive class when x >= 100 or x is missing.
MODEL = TreeEnsembleModel(
    features=["x"],
    trees=[[Node("x", 100.0, 1, 2, 2), Node(leaf_value=-1.0), Node(leaf_value=1.0)]],
)


def make_request_bodies_df(spark, bodies):
    return spark.createDataFrame([(body,) for body in bodies], "body string")


def boxes(spark, entries):
    rows = [(x, n, x, n) for x, n in entries]
    return spark.createDataFrame(rows, "a string, b string, x string, n string")


def test_json_fields_are_coerced_independently(spark):
    cases = {
        '{"x": 148, "n": 50}': (148.0, 50, []),
        ' {"n": "\\t+50 ", "x": " 1.48e2\\n"}\r\n': (148.0, 50, []),
        '{"x": "nAn", "n": -50.7}': (None, -50, []),
        '{"x": 1E-2, "n": 5e1}': (0.01, 50, []),
        '{"x": 1, "n": 2147483647.9}': (1.0, 2**31 - 1, []),
        '{"x": null, "x": 2, "n": "old", "n": 3.5}': (2.0, 3, []),
        '{"x": 2, "x": null, "n": 3.5, "n": "3.5"}': (None, None, ["x", "n"]),
        '{"\\u0078": 1, "n": 2, "other": {"x": 9, "x": 8}, "corrupt": 1}': (1.0, 2, []),
        '{"x": 1, "n": "50.0"}': (1.0, None, ["n"]),
        '{"x": 1, "n": "NaN"}': (1.0, None, ["n"]),
        '{"x": 1e999, "n": 2147483648}': (None, None, ["x", "n"]),
        '{"x": "Infinity", "n": 1e999}': (None, None, ["x", "n"]),
        '{"x": true, "n": true}': (None, None, ["x", "n"]),
        '{"x": [1], "n": {"n": 1}}': (None, None, ["x", "n"]),
        '{"x": 1, "n": {"a": 1, "a": 2}}': (1.0, None, ["n"]),
        '{"x": 1, "n": {"a": 1, "a": 2}, "n": 40}': (1.0, 40, []),
        '{"x": 1, "n": {"a": 1, "a": 2}, "n": 40.5}': (1.0, 40, []),
        '{"x": 1, "n": {"a": 1, "a": 2}, "n": "40.5"}': (1.0, None, ["n"]),
        '{"x": "88d", "n": ""}': (None, None, ["x", "n"]),
        '{"X": 1, "n": 2}': (None, 2, ["x"]),
        "{}": (None, None, ["x", "n"]),
    }
    coerced_df = scoring.coerce_json(make_request_bodies_df(spark, cases), FIELDS)
    assert {
        row.body: (row.x, row.n, row.failed) for row in coerced_df.collect()
    } == cases


def test_body_must_be_a_single_valid_json_object(spark):
    valid = '{"x": 1, "n": 2}'
    bodies = [None, "", "null", "5", '"text"', "x=1&n=2", valid[:-1], f"[{valid}]"]
    bodies += [
        valid + suffix
        for suffix in (" junk", valid, f",{valid}", "}", "]}", ",", " // note")
    ]
    bodies += [valid + '],"closed":true}', valid + '],"other":[']
    bodies += [
        valid.replace("1", number)
        for number in ("NaN", "Infinity", "01", "+1", "1.", ".5")
    ]
    bodies += [
        valid.replace('"', "'"),
        valid.replace("}", ",}"),
        valid.replace("}", ', "a": "\t"}'),
    ]
    coerced_df = scoring.coerce_json(make_request_bodies_df(spark, bodies), FIELDS)
    actual = {row.body: (row.x, row.n, row.failed) for row in coerced_df.collect()}
    assert actual == dict.fromkeys(bodies, (None, None, ["body"]))


def test_score_json_returns_response_or_first_error(spark):
    cases = {
        '{"x": 99.9, "n": 1}': ('{"status":"Undiabetic"}', None),
        '{"x": "NaN", "n": 1}': ('{"status":"Diabetic"}', None),
        '{"n": null}': (None, "x"),
        "{": (None, "body"),
    }
    scored_df = scoring.score_json(make_request_bodies_df(spark, cases), MODEL, FIELDS)
    assert {row.body: (row.response, row.error) for row in scored_df.collect()} == cases


def test_request_is_parsed_and_scored_once_without_shuffle(spark):
    plan = get_physical_plan(
        scoring.score_json(make_request_bodies_df(spark, ["{}"]), MODEL, FIELDS)
    )
    assert plan.count("from_json") == 1 and plan.count("leaf_sum(") == 1
    assert "Exchange" not in plan


def test_score_text_requires_fully_numeric_fields(spark):
    cases = {
        ("\t1e2\n", " 44 "): ("Diabetic", None),
        ("NAN", "44"): ("Diabetic", None),
        ("0", "-1"): ("Undiabetic", None),
        ("88", "44.0"): (None, "n"),
        ("27,5", ""): (None, "x"),
        (" 88", "44"): (None, "x"),
        (None, "44"): (None, "x"),
    }
    scored_df = scoring.score_text(boxes(spark, cases), MODEL, FIELDS)
    assert {
        (row.a, row.b): (row.status, row.error) for row in scored_df.collect()
    } == cases


def test_score_form_builds_payload_from_numeric_prefixes(spark):
    cases = {
        ("12abc", "44.7"): ('{"x":"12.0","n":44}', "Undiabetic"),
        (" \t99.96 mg", "4.4e1"): ('{"x":"100.0","n":4}', "Diabetic"),
        ("1.45", "+3"): ('{"x":"1.4","n":3}', "Undiabetic"),
        ("-.25e", "-3"): ('{"x":"-0.3","n":-3}', "Undiabetic"),
        ("2.5e7,5", "0"): ('{"x":"25000000.0","n":0}', "Diabetic"),
        ("", "30"): ('{"x":"NaN","n":30}', "Diabetic"),
        (None, "about 30"): ('{"x":"NaN","n":null}', None),
    }
    scored_df = scoring.score_form(boxes(spark, cases), MODEL, FIELDS)
    assert {
        (row.a, row.b): (row.payload, row.status) for row in scored_df.collect()
    } == cases


def test_extreme_form_values_do_not_fail_the_job(spark):
    entries = [("1e300", "9" * 30), ("9" * 100_000, "1"), ("1e20", "1")]
    scored_df = scoring.score_form(boxes(spark, entries), MODEL, FIELDS)
    assert [row.error for row in scored_df.collect()] == ["n", None, None]


def test_rounding_to_tenths_is_exact(spark):
    df = spark.range(-20_000, 20_000).selectExpr(
        "id / 200 * if(id % 7 = 0, 1001, 1) AS x"
    )
    for x, rounded in df.select("x", round_to_tenth(F.col("x"))).collect():
        assert rounded == float(Decimal(x).quantize(Decimal("0.1"), ROUND_HALF_UP))
