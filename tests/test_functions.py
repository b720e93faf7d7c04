"""Edge-case tests for the column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchyard.functions import names
from matchyard.functions.conversion import try_cast_string
from matchyard.functions.json_values import json_type
from matchyard.functions.times import seconds_between
from matchyard.runtime import create_local_df
from matchyard.schemas import TIMESTAMP_NTZ, LONG
from tests.support.rows import day


def apply_to_texts(spark, column_fn, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("data_type", "converted", "refused"),
    [
        (
            LONG,
            {"007": 7, "-3": -3, str(2**63 - 1): 2**63 - 1},
            ["", "1\n", "1.0", "1e3", "١"],
        ),
        (
            TIMESTAMP_NTZ,
            {
                "2024-02-29T23:59:59-05:00": datetime(2024, 2, 29, 23, 59, 59),
                "2025-01-01T00:00:00,5Z": datetime(2025, 1, 1, microsecond=500_000),
                "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
            },
            ["", "2025", "now", "2025-02-29T00:00:00Z", "2025-01-01T25:00:00Z"],
        ),
    ],
)
def test_try_cast_string_accepts_only_documented_formats(
    spark, data_type, converted, refused
):
    expected = converted | dict.fromkeys([*refused, None])
    assert (
        apply_to_texts(
            spark, lambda _: F.expr(try_cast_string("text", data_type)), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        (names.name_key, {"\tÉlan \r\n FC. ": "élan fc.", " ": ""}),
        (
            names.spelling_key,
            {"Él-an FC.": "elanfc", "E\u0301lan": "elan", "Волки 2": "волки2"},
        ),
        (names.stem_key, {"The Steam Team": "steam", "Owl E-Sports": "owl"}),
    ],
)
def test_name_keys(spark, key, expected):
    assert apply_to_texts(spark, key, expected) == expected


def test_json_types(spark):
    expected = {
        "{}": "object",
        "[1, {}]": "array",
        '"1"': "string",
        "false": "boolean",
        "null": "null",
        "-1.5e3": "number",
        None: None,
    }
    assert (
        apply_to_texts(spark, lambda text: json_type(F.parse_json(text)), expected)
        == expected
    )


def test_seconds_between_rounds_down_and_ignores_daylight_saving(spark):
    expected = {
        day(microseconds=999_999): 0,
        day(microseconds=-1): -1,
        day(180): 180 * 86_400,
    }
    df = create_local_df(
        spark, [(day(), end) for end in expected], "a timestamp_ntz, b timestamp_ntz"
    )
    assert dict(df.select("b", seconds_between("a", "b")).collect()) == expected
