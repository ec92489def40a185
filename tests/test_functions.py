"""Tests for column expressions, using literal inputs."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from packflow.functions import clock, paths, records, text


def evaluate_expression(spark, expression, inputs, data_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", expression(col("value"))).collect())
    ]


@pytest.mark.parametrize(
    ("expression", "readable", "unreadable"),
    [
        (
            text.number,
            {"007": 7, "999999999": 999999999},
            ["1234567890", "+1", " 1", "1\n", "１"],
        ),
        (
            text.short_date,
            {"991231": date(2099, 12, 31)},
            ["000000", "230229", "24021 ", "+40201"],
        ),
        (
            text.long_date,
            {"20240229": date(2024, 2, 29)},
            ["00000101", "240229", "202402290"],
        ),
        (
            text.second_of_day,
            {"000000": 0, "235959": 86399},
            ["240000", "006000", "12000"],
        ),
    ],
)
def test_unparseable_values_return_null(spark, expression, readable, unreadable):
    invalid_inputs = [*unreadable, "", None]
    actual = evaluate_expression(spark, expression, [*readable, *invalid_inputs])
    assert actual == [*readable.values(), *[None] * len(invalid_inputs)]


def test_split_lines_strips_one_bom_and_all_carriage_returns(spark):
    actual = evaluate_expression(
        spark, text.split_lines, ["\ufeff\ufeffa\r\nb\rc\n", ""]
    )
    assert actual == [["\ufeffa", "bc", ""], [""]]


def test_render_writes_nulls_as_empty_fields_and_preserves_literals(spark):
    row = (None, "\u3000x\t", date(2024, 2, 5))
    df = spark.createDataFrame([row], "n int, name string, day date")
    layout = "it's\\,{n},{name},{day},"
    rendered_df = df.select(
        records.render(df, layout), records.render(df, layout, trim=True)
    )
    assert tuple(rendered_df.first()) == (
        "it's\\,,\u3000x\t,20240205,",
        "it's\\,,x,20240205,",
    )
    with pytest.raises(ValueError, match="price"):
        records.render(df, "{price}")


def test_delimiter_in_field_makes_record_malformed(spark):
    lines = ["CS,a,", "CS,a,b,", "CS,a\n,", "CS,\r,"]
    actual = evaluate_expression(
        spark, lambda _: records.is_well_formed("value", "CS,{name},"), lines
    )
    assert actual == [True, False, False, False]


def test_escape_produces_single_non_hidden_path_segment_and_round_trips(spark):
    names = ["A1", "..", "a/b", "", "_x", "a b+c", "*~@%2F", "區"]
    segments = evaluate_expression(spark, paths.escape, names)
    assert segments[0] == "A1"
    assert all(s and s[0] not in "._" and not set(s) & set("/~* ") for s in segments)
    assert evaluate_expression(spark, paths.unescape, segments) == names


def test_clock_functions_ignore_daylight_saving(slicing_spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 5, 900000)

    def evaluate(expression):
        return evaluate_expression(
            slicing_spark, expression, [dst_gap_time], "timestamp_ntz"
        )[0]

    assert evaluate(clock.compact_time) == "20240310023005"
    assert evaluate(clock.hour_start) == datetime(2024, 3, 10, 2)
    assert (
        evaluate(lambda t: clock.seconds_between(clock.at(datetime(2024, 3, 10)), t))
        == 9005
    )
