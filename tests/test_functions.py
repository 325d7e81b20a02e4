"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollforward.functions import bitmaps, nested, text, times
from rollforward.functions.scores import classify_score
from tests.comparing import plain


@pytest.fixture
def check(spark):
    """Return a helper that checks ``function`` against ``(*inputs, expected)`` cases with the input ``schema``."""

    def assert_cases(function, schema, cases):
        df = spark.createDataFrame([case[:-1] for case in cases], schema)
        actual = [
            row[0] for row in df.select(function(*map(col, df.columns))).collect()
        ]
        assert plain(actual) == plain([case[-1] for case in cases])

    return assert_cases


def test_classify_score_uses_exclusive_lower_bounds(check):
    thresholds = {"average": 6, "star": 8, "good": 7}
    cases = [
        (8.1, "star"),
        (8.0, "good"),
        (7.0, "average"),
        (6.0, "bad"),
        (None, "bad"),
    ]
    check(lambda score: classify_score(score, thresholds, "bad"), "score double", cases)


def test_leading_date(check):
    invalid = [
        None,
        "",
        "2023",
        "2023-02-29",
        "2023-1-2 10:00",
        " 2023-01-02",
        "02/01/2023",
        "2023-01-2T",
    ]
    cases = [("2024-02-29", date(2024, 2, 29)), ("2023-01-02 99:99", date(2023, 1, 2))]
    check(
        times.leading_date, "text string", cases + [(value, None) for value in invalid]
    )


def test_parse_instant_requires_exact_format(check):
    valid_case = (
        "2023-02-06T00:05:53.714Z",
        datetime(2023, 2, 6, 0, 5, 53, 714000, UTC),
    )
    invalid = [
        "2023-02-06T00:05:53Z",
        "2023-02-06T00:05:53.7140Z",
        "2023-02-06T00:05:53.714+01",
        valid_case[0] + "\n",
    ]
    check(
        times.parse_instant,
        "text string",
        [valid_case] + [(value, None) for value in invalid],
    )


def test_utc_truncation_before_and_after_epoch(check):
    post_epoch = datetime(2023, 2, 6, 23, 59, 59, 999999, UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    check(
        times.utc_date,
        "at timestamp",
        [(post_epoch, post_epoch.date()), (pre_epoch, pre_epoch.date())],
    )
    hour_cases = [
        (ts, ts.replace(minute=0, second=0, microsecond=0))
        for ts in (post_epoch, pre_epoch)
    ]
    check(
        lambda ts: times.floor_timestamp(ts, timedelta(hours=1)),
        "at timestamp",
        hour_cases,
    )


def test_parse_minutes(check):
    cases = [("34:30", 34.5), ("0:20", 0.33), ("12", 12.0), ("1:75", 2.25)]
    check(
        text.parse_minutes,
        "clock string",
        cases + [(value, None) for value in (None, "", "x", "-3:10", "1.0:30")],
    )


def test_domain_and_url_host_extraction(check):
    check(
        text.site_of,
        "host string",
        [("Www.Shop.EXAMPLE", "shop.example"), ("Bare", "bare"), ("a.É.x", "É.x")],
    )
    url_cases = [
        ("HTTPS://Find.Example:80/a", "find.example"),
        ("a://b?c://d", "b"),
        ("x:///y://z", None),
        ("b", None),
    ]
    check(text.link_host, "link string", url_cases)


def test_parse_json_fields_requires_single_valid_object(check):
    # The invalid payloads are synthetic test data.
    invalid = [
        None,
        "",
        "null",
        "[]",
        '[{"ip":"1"}]',
        '{"ip":"1"',
        '{"ip":"1"} x',
        '{"ip":"1"},{}',
        "{'ip':'1'}",
    ]
    cases = [(' {"ip":"1","more":[1]} ', {"ip": "1"}), ('{"IP":"1"}', {"ip": None})]
    check(
        lambda body: text.parse_json_fields(body, ["ip"]),
        "body string",
        cases + [(value, None) for value in invalid],
    )


def test_bitmap_stores_as_of_date_in_most_significant_bit(check):
    as_of = date(2023, 1, 31)
    cases = [([0, 1, 31], 0xC0000001), ([0, 0], 0x80000000), ([-1, 32, 64], 0), ([], 0)]
    date_cases = [
        ([as_of - timedelta(days=offset) for offset in offsets], bits)
        for offsets, bits in cases
    ]
    check(
        lambda dates: bitmaps.dates_to_bitmap(dates, lit(as_of)),
        "dates array<date>",
        date_cases,
    )
    check(bitmaps.bitmap_digits, "bits bigint", [(0x40000001, "01" + "0" * 29 + "1")])
    prior_week_cases = [
        (1 << (31 - offset), 7 <= offset < 14) for offset in (6, 7, 13, 14)
    ]
    check(
        lambda bits: bitmaps.active_within(bits, 7, skip=7),
        "bits bigint",
        prior_week_cases,
    )
    with pytest.raises(ValueError, match="1 to 63"):
        bitmaps.dates_to_bitmap(F.array(), lit(as_of), width=64)


def test_set_array_element_pads_replaces_and_preserves_later_elements(check):
    cases = [
        (None, 5, [0, 0, 5]),
        ([1], None, [1, 0, 0]),
        ([1, 2, 3], 9, [1, 2, 9]),
        ([1, 2, 3, 4], 9, [1, 2, 9, 4]),
    ]
    check(
        lambda array, value: nested.set_array_element(array, 3, value),
        "slots array<bigint>, value bigint",
        cases,
    )


def test_map_and_array_merges_handle_null_inputs(check):
    map_cases = [
        ({"a": 1, "b": 1}, {"b": 2}, {"a": 1, "b": 2}),
        (None, {"b": 2}, {"b": 2}),
        ({"a": 1}, None, {"a": 1}),
    ]
    check(nested.merge_maps, "old map<string, int>, new map<string, int>", map_cases)
    array_schema = "old array<int>, new array<int>"
    check(
        nested.union_sorted,
        array_schema,
        [([1, 3], [2, 3], [1, 2, 3]), (None, [2], [2]), ([1], None, [1])],
    )
    check(
        nested.append_items,
        array_schema,
        [([3], [2, 3], [3, 2, 3]), (None, [2], [2]), ([1], None, [1])],
    )
