"""Test key, cell and status parsing and calendar arithmetic. All malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hypocaust.functions import cells, clock, keys
from hypocaust.functions.arithmetic import (
    round_half_up,
    integer_divide,
    overflow_safe_sum,
)
from tests.support import (
    HUB,
    NOW,
    TEMPERATURE,
    create_df,
    utc_datetime,
    reading_row,
    collect_sorted_rows,
)


def evaluate_column(spark, column, data_type, values) -> list:
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", zip(values))
        .select(column)
        .collect()
    ]


def test_number_parses_only_in_range_ascii_integers(spark):
    valid = {
        "7": 7,
        "+7": 7,
        "007": 7,
        "-0": 0,
        "0" * 40 + "1": 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        "+",
        " 7",
        "7\n",
        "7.5",
        "7.",
        "7e1",
        "7°",
        "nan",
        "٧",
        "2147483648",
    ]
    actual = evaluate_column(spark, cells.number("x"), "STRING", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_bigint_parsing_is_limited_to_64_bits(spark):
    texts = [str(2**63 - 1), str(2**63)]
    assert evaluate_column(spark, cells.number("x", "bigint"), "STRING", texts) == [
        2**63 - 1,
        None,
    ]


def test_key_must_match_format_exactly(spark):
    valid_key = reading_row(TEMPERATURE, NOW, 0)[0]
    malformed_keys = [
        valid_key + "\n",
        " " + valid_key,
        valid_key[:-1],
        valid_key + "0",
        valid_key.upper(),
        valid_key.replace("_", "-"),
    ]
    malformed_keys.append("é" + valid_key[1:])
    actual = evaluate_column(
        spark, keys.READING_KEY.matches("x"), "STRING", [valid_key, *malformed_keys]
    )
    assert actual == [True] + [False] * 7


def test_reading_key_round_trips(make_warehouse):
    uploads = [
        reading_row(TEMPERATURE, epoch, 5, seq)
        for epoch, seq in [(0, 0), (keys.MAX_EPOCH, 12)]
    ]
    decoded = make_warehouse(sensor_values=uploads).readings()
    assert collect_sorted_rows(
        decoded.select("hub", "epoch", "seq", keys.reading_key())
    ) == [
        (HUB, 0, 0, uploads[0][0]),
        (HUB, keys.MAX_EPOCH, 12, uploads[1][0]),
    ]


def test_catalog_key_rejects_millisecond_epoch():
    with pytest.raises(ValueError, match="seconds since 1970"):
        keys.catalog_key(NOW * 1_000)


def test_status_matching_ignores_ascii_case_only(spark):
    statuses = [None, "TBC", "x\ntbc ", "", "ｔｂｃ", "Running", "running\n", "runnıng"]
    assert (
        evaluate_column(spark, cells.is_waiting("x"), "STRING", statuses)
        == [True] * 3 + [False] * 5
    )
    is_running = evaluate_column(spark, cells.is_running("x"), "STRING", statuses)
    assert is_running == [status == "Running" for status in statuses]


def test_next_poll_is_strictly_later(spark):
    assert evaluate_column(spark, clock.next_poll("x"), "BIGINT", [0, 299, 300]) == [
        300,
        300,
        3_900,
    ]


def test_upload_one_microsecond_late_waits_for_next_poll(spark):
    uploads = create_df(
        spark,
        "written_at TIMESTAMP",
        zip([utc_datetime(0), utc_datetime(300), utc_datetime(300, 1)]),
    )
    assert collect_sorted_rows(uploads.select(clock.first_eligible_poll())) == [
        (300,),
        (300,),
        (3_900,),
    ]


def test_weeks_start_on_monday_in_utc(spark):
    monday = 1_708_905_600
    week_starts = evaluate_column(
        spark, clock.utc_week_start("x"), "BIGINT", [0, monday - 1, monday]
    )
    assert week_starts == [date(1969, 12, 29), date(2024, 2, 19), date(2024, 2, 26)]


def test_round_half_up_rounds_ties_toward_positive_infinity(spark):
    assert evaluate_column(
        spark, round_half_up("x"), "DOUBLE", [2.5, -2.5, -2.6, -0.5]
    ) == [3, -2, -3, 0]


@pytest.mark.parametrize(
    ("scores", "mean"),
    [([100, 103], 101), ([-100, -103], -101), ([2**63 - 1] * 2, 2**63 - 1)],
)
def test_means_truncate_toward_zero_and_do_not_overflow(spark, scores, mean):
    assert evaluate_column(
        spark, integer_divide(overflow_safe_sum("x"), F.count("*")), "BIGINT", scores
    ) == [mean]
