"""Property-based tests comparing text and number handling with pure Python reference implementations."""

import math
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tripmill.functions.numbers import round_hundredths
from tripmill.functions.text import parse_number, split_fields
from tripmill.functions.times import time_literal, trip_duration
from tripmill.sources.catalog import register_csv
from tripmill.sources.upload import write_csv
from tripmill.toolkit.frames import create_local_df

property_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def batches(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=100, max_size=150)


def reference_split_fields(line: str) -> list[str]:
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return [
        (
            field[1:-1]
            if re.fullmatch('".*"', field) and field.count('"') % 2 == 0
            else field
        )
        for field in fields
    ]


def reference_parse_number(text: str) -> float | None:
    try:
        return float(text) if set(text) <= set("0123456789+-.eE ") else None
    except ValueError:
        return None


@property_test_settings
@given(batches(st.text('",a ', max_size=12)))
def test_lines_split_at_commas_outside_quotes(spark, lines):
    df = create_local_df(spark, [[line] for line in lines], "line string")
    assert collect_rows(df.select(split_fields(F.col("line")))) == [
        (reference_split_fields(line),) for line in lines
    ]


def test_split_fields_handles_very_long_quoted_line(spark):
    df = spark.range(1).select(F.repeat(F.lit('"a,b"c'), 100_000).alias("line"))
    assert df.select(split_fields(F.col("line")) == F.array("line")).first()[0]


@property_test_settings
@given(batches(st.text("0129+-.eE xpfd\t", max_size=5)))
def test_parse_number_accepts_only_decimal_literals(spark, texts):
    df = create_local_df(spark, [[text] for text in texts], "text string")
    assert collect_rows(df.select(parse_number(F.col("text")))) == [
        (reference_parse_number(text),) for text in texts
    ]


@property_test_settings
@given(
    batches(
        st.floats(allow_nan=False)
        | st.integers(-(10**8), 10**8).map(lambda thousandths: thousandths / 1000)
    )
)
def test_round_hundredths_applies_half_up_to_shortest_repr(spark, values):
    def reference_round(value: float) -> float:
        if math.isinf(value):
            return value
        return float(
            Decimal(repr(value)).quantize(
                Decimal("0.01"), ROUND_HALF_UP, Context(prec=400)
            )
        )

    df = create_local_df(spark, [[value] for value in values], "value double")
    assert collect_rows(df.select(round_hundredths(F.col("value")))) == [
        (reference_round(value),) for value in values
    ]


def test_every_plausible_duration_is_rounded_correctly(spark):
    start = time_literal("2024-01-01")
    minutes = spark.range(6, 86_401).select(
        trip_duration(start, F.timestamp_add("SECOND", "id", start))
    )
    assert collect_rows(minutes) == [
        (round(seconds / 60, 2),) for seconds in range(6, 86_401)
    ]


@property_test_settings
@given(batches(st.tuples(*[st.none() | st.text(' ",\\#\t\r\n\0aé', max_size=5)] * 2)))
def test_text_round_trips_through_landing_csv(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "rows")
    write_csv(create_local_df(spark, rows, "a string, b string"), path)
    expected = [
        [re.sub("[\r\n]", " ", value) if value else None for value in row]
        for row in rows
    ]
    assert_same_rows(spark.table(register_csv(spark, path, "round_trip")), expected)
