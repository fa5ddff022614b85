"""Tests for parsing numbers, timestamps and lab values from text. All lab data is synthetic."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, lit

from tallyward.functions import labs, numbers, text, times
from tests.made_up import EDGE_CASE_STRINGS


def evaluate(spark, column_fn, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def check(spark, column_fn, expected):
    assert evaluate(spark, column_fn, expected) == expected


def test_read_number_accepts_only_plain_decimals(spark):
    valid = {"7": 7.0, "+7": 7.0, " -12.50 ": -12.5, "007": 7.0, "1" + "0" * 30: 1e30}
    invalid = [
        None,
        "",
        " ",
        "12,50",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "3\n",
        "\t3",
        "١٢",
        "- 1",
        "1d",
    ]
    check(spark, numbers.read_number, valid | dict.fromkeys(invalid))


def test_read_amount_returns_exact_decimals(spark):
    check(
        spark,
        numbers.read_amount,
        {" 0.1": Decimal("0.1"), "-19.99": Decimal("-19.99")},
    )


def test_read_cents_rounds_half_away_from_zero(spark):
    expected = {
        "1.005": 101,
        "-1.005": -101,
        "0.0049999999999999": 0,
        "12": 1200,
        "yok": None,
    }
    check(spark, numbers.read_cents, expected)


def test_read_whole_number_accepts_only_64_bit_integers(spark):
    expected = {
        " 025 ": 25,
        "+1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
    }
    check(spark, numbers.read_whole_number, expected)


def test_read_time_accepts_only_valid_timestamps_in_supported_formats(spark):
    valid = {
        "2012-02-29": datetime(2012, 2, 29),
        " 1.2.2021 9:05 ": datetime(2021, 2, 1, 9, 5),
        " 1.2.2021 ": datetime(2021, 2, 1),
        "10.03.2013 02:30:59": datetime(2013, 3, 10, 2, 30, 59),
        "1500-01-01 0:00": datetime(1500, 1, 1),
    }
    invalid = [
        *(
            None,
            "",
            "2013-02-29",
            "31.4.2021",
            "2021-1-1",
            "1.1.21",
            "0000-01-01",
            "1.1.0000",
        ),
        *(
            "1.1.2021 24:00",
            "1.1.2021 10:60",
            "1.1.2021 10:00:60",
            "1.1.2021 10:5",
            "1.1.2021 10",
        ),
        *(
            "2021-01-01T10:00",
            "2021-01-01 10:00Z",
            "2021-01-01\n",
            "2021-01-01 10:00:00.5",
            "now",
        ),
    ]
    check(spark, times.read_time, valid | dict.fromkeys(invalid))


def test_durations_ignore_daylight_saving(spark):
    def seconds_since_saturday_noon(column):
        saturday_noon = times.timestamp_ntz_literal(datetime(2021, 3, 13, 12))
        return times.seconds_between(saturday_noon, times.read_time(column))

    check(
        spark,
        seconds_since_saturday_noon,
        {"14.3.2021 12:00": 86400, "13.3.2021 11:59:59": -1},
    )


def test_format_timestamp_includes_fractional_seconds_only_when_nonzero(spark):
    expected = {
        "2013-03-10 02:30": "2013-03-10 02:30:00",
        "2013-03-10 02:30:00.12": "2013-03-10 02:30:00.120000",
    }
    check(
        spark,
        lambda column: times.format_timestamp(column.cast("timestamp_ntz")),
        expected,
    )


def test_extract_lab_value_returns_first_literal_match(spark):
    expected = {
        "PT = 14.3 sn, PT = 99": 14.3,
        "PT = bekleniyor, PT = 12": 12.0,
        "PT = 10,5": 10.0,
        "SGPT = 40": 40.0,
        **dict.fromkeys([None, "aPTT = 30", "PT=9", "pt = 9", "PT = -1"]),
    }
    check(spark, lambda history: labs.lab_value(history, "PT"), expected)


def test_extract_lab_value_escapes_regex_characters_in_lab_name(spark):
    expected = {r"Ca++ (i)\E = 1.2": 1.2, "Caa i = 3": None}
    check(spark, lambda history: labs.lab_value(history, r"Ca++ (i)\E"), expected)
    check(spark, lambda history: labs.lab_value(history, lit(r"Ca++ (i)\E")), expected)


def test_first_time_stamp_returns_first_match_even_if_invalid(spark):
    expected = {
        "x 131.12.2020 10:000, 1.1.2021 9:00": "131.12.2020 10:000",
        "1.1.2021, 2.1.2021 9:00:30": "2.1.2021 9:00",
        "2021-01-01 09:00": "",
    }
    check(spark, labs.first_time_stamp, expected)


def test_file_safe_names_are_ascii_short_and_unique_ignoring_case(spark):
    names = evaluate(
        spark, text.file_safe, [*EDGE_CASE_STRINGS, "a/b", "A/B", "..", "unknown"]
    )
    assert len({name.lower() for name in names.values()}) == len(names)
    assert all(
        name.isascii() and name.replace("-", "").isalnum() for name in names.values()
    )
    assert max(map(len, names.values())) < 100
    assert names["İğüşçöı"].startswith("Iguscoi-")
