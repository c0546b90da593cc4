"""Tests for date, dict literal, CSV and JSON parsing. Malformed and malicious inputs are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from offertrail.functions.csv_text import csv_amount, csv_cells, csv_integer
from offertrail.functions.dates import strict_date
from offertrail.functions.dict_text import parse_dict_field
from offertrail.functions.json_fields import json_shape, parse_json_fields
from offertrail.functions.json_text import parse_json_object
from offertrail.operators.events import filter_by_period
from offertrail.operators.loads import with_event_field
from offertrail.periods import ALL_TIME, Period
from offertrail.plans.landing.fields import landing_schemas
from tests.support import to_multiset, make_landing_lines, write_tables


def make_text_df(spark, values, column_name="text"):
    return spark.createDataFrame(
        pa.table({column_name: pa.array(list(values), pa.string())})
    )


def evaluate(spark, column_fn, values):
    return dict(
        make_text_df(spark, values).select("text", column_fn(col("text"))).collect()
    )


BAD_DATES = [
    *(
        None,
        "",
        "2021-02-29",
        "2020-13-02",
        "0000-01-01",
        "2020-2-29",
        "20200229",
        "29/02/2020",
    ),
    *(
        " 2020-02-29",
        "2020-02-29 ",
        "2020-02-29\n",
        "2020-02-2T",
        "2020-02-29T08:15",
        "+020-02-29",
    ),
]


def test_strict_date_parses_only_valid_iso_dates(spark):
    expected = dict.fromkeys(BAD_DATES) | {"2020-02-29": date(2020, 2, 29)}
    assert evaluate(spark, strict_date, expected) == expected


@pytest.mark.parametrize(
    "period", [ALL_TIME, Period(date(2020, 2, 1), date(2020, 2, 29))]
)
def test_short_and_long_periods_filter_out_invalid_dates(spark, period):
    df = make_text_df(spark, [*BAD_DATES, "2020-02-29"], "day")
    assert filter_by_period(df, period).collect() == [(date(2020, 2, 29),)]


scalars = st.none() | st.booleans() | st.integers() | st.floats(-1e9, 1e9) | st.text()
literals = st.recursive(
    scalars,
    lambda children: st.lists(children)
    | st.dictionaries(st.just("value_prop") | st.text(), children),
)


@given(st.dictionaries(st.text(), literals, max_size=3), st.text())
def test_dict_field_round_trips_through_repr(other_fields, value):
    assert parse_dict_field(
        repr(other_fields | {"value_prop": value}), "value_prop"
    ) == (value, "ok")


@given(st.dictionaries(st.text(), scalars, max_size=3), st.data())
def test_truncated_dict_is_unparseable(record, data):
    text = repr(record)
    prefix_length = data.draw(st.integers(0, len(text) - 1))
    assert parse_dict_field(text[:prefix_length], "value_prop") == (None, "unparseable")


def test_event_parsing_reports_status_without_executing_code(spark, tmp_path):
    marker_path = tmp_path / "ran"
    expected = {
        None: (None, "absent"),
        "{'value_prop': 'a', 'value_prop': 'True b'}": ("True b", "ok"),
        r"""{"value_prop": '\x41é\t\''}""": ("Aé\t'", "ok"),
        '{"value_prop": "\\ud83c\\udf81"}': ("🎁", "ok"),
        "{'value_prop': ''}": ("", "ok"),
        "{'value_prop': 7}": (None, "missing"),
        "{'inner': {'value_prop': 'a'}}": (None, "missing"),
        "": (None, "unparseable"),
        "['value_prop']": (None, "unparseable"),
        "{'value_prop': 'a'} {}": (None, "unparseable"),
        "{'value_prop': 'a', 'b': set()}": (None, "unparseable"),
        f"{{'value_prop': open({str(marker_path)!r}, 'w').name}}": (
            None,
            "unparseable",
        ),
    }
    parsed_rows = with_event_field(
        make_text_df(spark, expected, "event_data")
    ).collect()
    assert {text: (value, status) for text, value, status in parsed_rows} == expected
    assert not marker_path.exists()


def test_flat_dict_regex_matches_python_parser(spark):
    rng = random.Random(4)
    keys = ["'value_prop'", '"value_prop"', "'other'", r"'value_\x70rop'", "1"]
    values = [
        "'a'",
        '"it\'s"',
        "''",
        "'乗🎁'",
        r"'a\'b'",
        "\"x', 'value_prop': 'y\"",
        "'}'",
    ]
    values += [
        "None",
        "True",
        "none",
        "0",
        "-1.5",
        "01",
        "1.",
        "[]",
        "{'value_prop': 'z'}",
        "'a",
    ]
    entries = [f"{key}: {value}" for key in keys for value in values]
    cases = {
        "{"
        + ", ".join(rng.choices(entries, k=rng.randrange(4)))
        + rng.choice(["}", ", }", ""])
        for _ in range(5000)
    }
    cases.add("{" + "'n': 1, " * 20_000 + "'value_prop': 'long'}")
    for text, *actual in with_event_field(
        make_text_df(spark, cases, "event_data")
    ).collect():
        assert tuple(actual) == parse_dict_field(text, "value_prop"), text


def test_csv_cells_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randint(2, 5))
        ]
        for _ in range(500)
    ]
    records.append(['x,"' * 20_000, ""])
    expected = {'a,"cut off': None, '"closed"early,b': None}
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        expected[buffer.getvalue()] = record
    assert evaluate(spark, csv_cells, expected) == expected


def test_csv_amount_and_integer_parsing(spark):
    amounts = {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "7": 7}
    amounts |= dict.fromkeys(["NaN", "1,5", " 1", "1" * 30])
    assert evaluate(spark, csv_amount, amounts) == amounts
    integers = {"-7": -7, "5000000000": 5_000_000_000} | dict.fromkeys(
        ["1.0", " 1", "9" * 20]
    )
    assert evaluate(spark, csv_integer, integers) == integers


def test_json_parsing_requires_exactly_one_object_per_line(spark):
    valid_cases = {
        ' {"n": 1, "extra": [{}]} ': (1,),
        '{"n": ""}': (None,),
        "{}": (None,),
    }
    invalid_lines = [
        *(
            '{"n": 1',
            '{"n": 1}}',
            '{"n": 1} x',
            '{"n": 1}{"n": 2}',
            '{"n": 1},{"n": 2}',
        ),
        *(
            '[{"n": 1}]',
            "null",
            "7",
            "{'n': 1}",
            '{"n": "1"}',
            '{"n": 1.0}',
            '{"x": NaN}',
        ),
        '{"n": 1}],"seal":0}',
    ]
    expected = valid_cases | dict.fromkeys(invalid_lines)
    parsed = evaluate(
        spark, lambda line: parse_json_object(line, "struct<n: bigint>"), expected
    )
    assert parsed == expected


def test_json_schema_inference_uses_literal_types_and_last_duplicate_key(
    spark, tmp_path
):
    types = {"1": "integer", "9" * 40: "integer", "1.0": "decimal", "1e3": "decimal"}
    types |= {
        "1000000000000000000.0": "decimal",
        '"1"': "string",
        "true": "boolean",
        "[]": "array",
    }
    lines = [f'{{"f{i}": {text}}}' for i, text in enumerate(types)]
    lines += [
        '{"keep":1,"n":{"k":1,"k":2.5}}',
        '{"twice": 1, "twice": "a"}',
        '{"bad": 01}',
    ]
    lines += ['{"none": null, "empty": "", "bare": {}}']
    data_dir = write_tables(
        tmp_path, landing_lines=make_landing_lines("d", "any.json", lines)
    )
    expected = {f"f{i}": json_type for i, json_type in enumerate(types.values())}
    expected |= {"keep": "integer", "n.k": "decimal", "twice": "string"}
    actual_df = landing_schemas(spark, data_dir).select(
        "field", "value_count", "inferred_type"
    )
    assert to_multiset(actual_df) == to_multiset(
        (field, 1, json_type) for field, json_type in expected.items()
    )


def test_json_shape_preserves_field_types_and_validity(spark):
    rng = random.Random(5)
    values = [
        '"a1"',
        '""',
        r'"\"7\":"',
        r'"\u00e9"',
        r'"\x"',
        '"\t"',
        '"a',
        "-10.05e+12",
        "007",
    ]
    values += [
        "0",
        "1.",
        "NaN",
        "true",
        "null",
        '["x", 25]',
        '{"k2" : "v", "": 30}',
        '"a" "b"',
    ]
    members = [
        f"{key}: {value}" for key in ('"k1"', '"k 22"', r'"\"3"') for value in values
    ]
    lines = {
        "{" + ",".join(rng.choices(members, k=rng.randrange(4))) + "}"
        for _ in range(3000)
    }

    def get_field_types(line):
        fields = parse_json_fields(line)
        return fields and {
            field: [json_type for json_type, _ in entries]
            for field, entries in fields.items()
        }

    for line, shape in evaluate(spark, json_shape, lines).items():
        assert get_field_types(shape) == get_field_types(line), line
