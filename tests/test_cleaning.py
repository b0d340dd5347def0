"""Tests for reading and validating bids, traders and messages. The corrupt lines and payloads are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from bidroster.jobs.quarantine import quarantine_bids
from bidroster.operators.bids import (
    get_bid_values,
    deduplicate_bids,
    get_rejection_reason,
)
from bidroster.operators.traders import get_rejected_traders, explode_specialisations
from bidroster.operators.vehicles import auctions, parse_vehicle_details
from bidroster.sources import schemas
from bidroster.sources.json_lines import read_bid_file, read_with_raw_lines
from tests.support import (
    T0,
    make_bid_line,
    create_df,
    messages,
    payload,
    create_raw_bids,
    create_raw_traders,
    rows,
    write_text_file,
    trader,
    vehicle,
)

NULL_RECORD = (None, None, None)
EXPECTED_RECORDS_BY_LINE = {
    '{"bidding_timestamp": "1", "trader_id": "t", "vehicle_id": "v"}': [
        ("1", "t", "v")
    ],
    '{"vehicle_id": "v", "bidding_timestamp": 1741000000, "note": {"trader_id": "t"}}': [
        ("1741000000", None, "v")
    ],
    '{"trader_id": "first", "trader_id": "last", "Vehicle_ID": "v"}': [
        (None, "last", None)
    ],
    '{"trader_id": "a\\u002db\\/c", "vehicle_id": true}': [(None, "a-b/c", "true")],
    '[{"trader_id": "a"}, {"trader_id": "b"}]': [(None, "a", None), (None, "b", None)],
    '{"bidding_timestamp": "1", "trader_id": "t", "vehicle_id": "cut off': [
        NULL_RECORD
    ],
    '{"bidding_timestamp": "1", "trader_id": "t", "vehicle_id": "v"': [NULL_RECORD],
    '[{"trader_id":"a"},{"trader_id":"b\\q}]': [NULL_RECORD],
    '[{"trader_id":"a"},{"trader_id":"b\\q"}]': [NULL_RECORD],
    '[{"trader_id": "a"}, 7]': [NULL_RECORD],
    '{"bidding_timestamp": 1.741000E9, "trader_id": "2.50", "vehicle_id": -0}': [
        ("1.741000E9", "2.50", "-0")
    ],
    '[{"bidding_timestamp": 1741234000.0, "vehicle_id": [1e3,"\\":1.0"]}]': [
        ("1741234000.0", None, '[1e3,"\\":1.0"]')
    ],
    '{"bidding_timestamp": 01.5}': [NULL_RECORD],
    '{"bidding_timestamp": 1.5, 2.5: 1}': [NULL_RECORD],
    '{"bidding_timestamp":"1","trader_id":"raw\ttab","vehicle_id":"v"}': [NULL_RECORD],
    '\N{BYTE ORDER MARK}{"trader_id": "\N{AUTOMOBILE}"}\r': [
        (None, "\N{AUTOMOBILE}", None)
    ],
    "not JSON": [NULL_RECORD],
    "null": [NULL_RECORD],
    "[]": [],
    "   ": [],
    "": [],
}


def create_bids_with_timestamps(spark, *timestamps):
    return create_df(
        spark,
        [(timestamp, trader(1), vehicle(1), 0) for timestamp in timestamps],
        schemas.DELIVERED_BIDS_SCHEMA,
    )


@pytest.mark.parametrize("line", EXPECTED_RECORDS_BY_LINE)
def test_both_readers_parse_line_into_expected_records(spark, tmp_path, line):
    path = write_text_file(tmp_path / "bids.json", [line])
    assert rows(read_bid_file(spark, path)) == EXPECTED_RECORDS_BY_LINE[line]
    assert (
        rows(read_with_raw_lines(spark, path, schemas.BID_FIELDS), *schemas.BID_FIELDS)
        == EXPECTED_RECORDS_BY_LINE[line]
    )


def test_both_readers_agree_on_fuzzed_lines(spark, tmp_path):
    rng, lines = random.Random(0), []
    flat_lines = [line for line in EXPECTED_RECORDS_BY_LINE if "[1e3" not in line]
    for _ in range(6000):
        line = rng.choice(
            [
                rng.choice(flat_lines),
                f"[{rng.choice(flat_lines)},{rng.choice(flat_lines)}]",
            ]
        )
        offset = rng.randrange(len(line) + 1)
        lines.append(
            line[:offset]
            + rng.choice(["", *'"\\,:]} -.e0\té'])
            + line[offset + rng.randrange(2) :]
        )
    path = write_text_file(tmp_path / "bids.json", lines)
    with_raw_lines_df = read_with_raw_lines(spark, path, schemas.BID_FIELDS)
    assert Counter(rows(read_bid_file(spark, path))) == Counter(
        rows(with_raw_lines_df, *schemas.BID_FIELDS)
    )


def test_valid_and_rejected_counts_sum_to_input_count(spark, tmp_path):
    timestamps = "1.741000E9", "1741234000.0", "1741000000"
    unquoted_lines = [
        make_bid_line(timestamp, 1, 1).replace(f'"{timestamp}"', timestamp)
        for timestamp in timestamps
    ]
    path = write_text_file(
        tmp_path / "bids.json", [*EXPECTED_RECORDS_BY_LINE, *unquoted_lines]
    )
    rejected_rows = rows(
        quarantine_bids(
            spark, path, str(tmp_path / "valid"), str(tmp_path / "rejected")
        )
    )
    assert (
        len(rejected_rows) + spark.read.parquet(str(tmp_path / "valid")).count()
        == read_bid_file(spark, path).count()
    )
    assert [dict(rejected_rows).get(line) for line in unquoted_lines] == [
        "timestamp_not_integer",
        "timestamp_length",
        None,
    ]


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        ("1741000000", trader(1), vehicle(1), None),
        ("-000000001", "\N{AUTOMOBILE}" * 36, "X" * 36, None),
        ("1741", None, vehicle(1), "missing_field"),
        ("1741000000000", "short", vehicle(1), "timestamp_length"),
        ("1741000000", trader(1) + " ", "short", "trader_id_length"),
        ("2025-03-03", trader(1), "", "vehicle_id_length"),
        (" 741000000", trader(1), vehicle(1), "timestamp_not_integer"),
        ("174100000\n", trader(1), vehicle(1), "timestamp_not_integer"),
    ]
    raw_df = create_df(
        spark, cases, schemas.build_string_schema(*schemas.BID_FIELDS, "expected")
    )

    assert all(
        reason == expected
        for reason, expected in rows(raw_df, get_rejection_reason(), "expected")
    )
    assert rows(deduplicate_bids(raw_df), "bid_time") == [(-1,), (1741000000,)]


def test_timestamps_are_compared_as_numbers(spark):
    assert rows(
        deduplicate_bids(
            create_bids_with_timestamps(spark, "0000000001", "+000000001")
        ),
        "bid_time",
    ) == [(1,)]


def test_bids_are_deduplicated_only_before_dropping_time_and_vehicle(spark):
    raw_df = create_raw_bids(
        spark, [(T0, 1, 1), (T0, 1, 1), (T0, 1, 2), (T0 + 1, 1, 1)]
    )
    assert rows(get_bid_values(raw_df)) == [(trader(1), 1)] * 3


@pytest.mark.parametrize("timestamp", ["12345abcde", " 123456789", "1.741000E9"])
def test_strict_mode_raises_on_ten_character_non_integer_timestamp(spark, timestamp):
    raw_df = create_bids_with_timestamps(spark, "1741000000", timestamp)
    assert deduplicate_bids(raw_df).count() == 1
    with pytest.raises(PySparkException, match=f"'{timestamp}' is not an integer"):
        deduplicate_bids(raw_df, strict=True).count()


def test_strict_mode_still_drops_records_with_invalid_field_lengths(spark):
    invalid_id_df = create_df(
        spark,
        [("12345abcde", trader_id, vehicle(1), 0) for trader_id in ("short", None)],
        schemas.DELIVERED_BIDS_SCHEMA,
    )
    raw_df = create_bids_with_timestamps(spark, "1741000000", "yesterday", None).union(
        invalid_id_df
    )
    assert rows(deduplicate_bids(raw_df, strict=True), "bid_time") == [(1741000000,)]


def test_categories_are_split_verbatim_dropping_only_trailing_empty_tokens(spark):
    tokens_by_input = {
        "A/": ["A"],
        "/A": ["", "A"],
        "A//B": ["", "A", "B"],
        "A/A///": ["A"],
        "SUV/suv/ SUV": [" SUV", "SUV", "suv"],
        "/": [],
        "": [],
        None: [],
    }
    raw_df = create_raw_traders(spark, dict(enumerate(tokens_by_input)))
    expected = [
        (trader(trader_num), token)
        for trader_num, text in enumerate(tokens_by_input)
        for token in tokens_by_input[text]
    ]

    assert rows(explode_specialisations(raw_df)) == expected
    assert rows(get_rejected_traders(raw_df), "specialised_categories", "reason") == [
        (None, "missing_categories"),
        ("", "missing_categories"),
        ("/", "only_separators"),
    ]


def test_trader_with_multiple_records_gets_union_of_categories(spark):
    raw_df = create_raw_traders(spark, {1: "Van/Estate"}).union(
        create_raw_traders(spark, {1: "Estate/Quad"})
    )
    assert rows(explode_specialisations(raw_df), "category") == [
        ("Estate",),
        ("Quad",),
        ("Van",),
    ]


def test_only_well_formed_utf8_json_objects_are_parsed(spark):
    unparsed = (False, None, None, None)
    expected_by_payload = {
        payload(category="Van", year="2019", mileage=-5): (True, "Van", 2019, -5),
        payload(category=7, year="+2019", mileage="9" * 19): (True, "7", None, None),
        payload(Category="Van", seller={"category": "Van"}): (True, None, None, None),
        b'{\n  "category": "Van"\n}': (True, "Van", None, None),
        b'{"category": 2.50, "year": 2019.0, "mileage": -0}': (True, "2.50", None, 0),
        b'{"category": 1e999, "year": 2019}': (True, "1e999", 2019, None),
        b'{"category": {"a":[1e3,"2.0"]}}': (True, '{"a":[1e3,"2.0"]}', None, None),
        b'{"category": 2.50': unparsed,
        b'{"category": "Van", "year": "20': unparsed,
        b'{"category": "Coup\xe9"}': unparsed,
        b'[{"category": "Van"}]': unparsed,
        b'"Van"': unparsed,
        b" ": unparsed,
        b"": unparsed,
        None: unparsed,
    }
    raw_df = create_df(
        spark,
        [
            (message_id, 0, value)
            for message_id, value in enumerate(expected_by_payload)
        ],
        schemas.MESSAGES_SCHEMA,
    )
    parsed_rows = rows(
        parse_vehicle_details(raw_df),
        "message_id",
        "is_object",
        "category",
        "model_year",
        "mileage",
    )
    assert [row[1:] for row in parsed_rows] == list(expected_by_payload.values())


def test_earliest_message_opens_auction_even_if_it_arrives_late(spark):
    messages_df = messages(
        spark, [(1, T0 + 9, 1, "Van"), (2, T0, 1, None), (3, T0, 1, "Estate")]
    )
    assert rows(auctions(messages_df), "vehicle_id", "category", "opened_second") == [
        (vehicle(1), None, T0)
    ]
