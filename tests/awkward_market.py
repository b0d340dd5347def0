"""Generate a small marketplace dataset of edge cases. All rows, including the malformed lines, are synthetic.

Timestamps fall on and next to the boundaries that the jobs depend on. The data is heavily skewed towards one trader,
one vehicle and one group of duplicates. Many traders tie, and some accounts have identical bids.
"""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

from bidroster.functions.times import DAY, HOUR, WEEK
from tests.support import (
    MICROS_PER_SECOND,
    T0,
    format_trader_list,
    payload,
    trader,
    vehicle,
)

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
SCHEMAS = {
    "bids": {
        "bidding_timestamp": _TEXT,
        "trader_id": _TEXT,
        "vehicle_id": _TEXT,
        "delivered_at": _TIME,
    },
    "bid_lines": {"line": _TEXT},
    "traders": {"trader_id": _TEXT, "name": _TEXT, "specialised_categories": _TEXT},
    "trader_lines": {"line": _TEXT},
    "vehicle_messages": {
        "message_id": pa.int64(),
        "sent_at": _TIME,
        "value": pa.binary(),
    },
    "ranked_traders": {
        "category": _TEXT,
        "category_top_traders": _TEXT,
        "processed_timestamp": _TIME,
    },
    "vehicle_categories": {"category": _TEXT},
    "account_reviews": {
        "review_id": pa.int64(),
        "trader_id": _TEXT,
        "reviewed_at": _TIME,
        "verdict": _TEXT,
    },
}

_CATEGORIES = [
    "Van",
    "Van",
    "Van",
    "Coupé",
    "Estate",
    "van",
    " Van",
    "",
    "COUPÉ",
    "Retired",
    "Unranked",
    None,
]
_SPECIALISATIONS = [
    *(
        "Van",
        "Van",
        "Van/Coupé",
        "Van/Estate/",
        "Van/Van",
        "/Van",
        "Estate//Van",
        "Coupé///",
        " Van/van",
        "Van/\n",
    ),
    *("/", "", None),
]
_DELAYS = [
    -1,
    0,
    1,
    59,
    60,
    1800,
    1801,
    HOUR,
    HOUR + 1,
    6 * HOUR,
    6 * HOUR + 1,
    3 * DAY,
    3 * DAY + 1,
]
_DELIVERY_LAGS = [-1, 0, 0, 0, 0, 1, 1, 4, 5, 40]
# IDs of 36 code points that sort differently in UTF-16 than by code point.
_UNICODE_IDS = ["\N{AUTOMOBILE}" * 36, "\N{FULLWIDTH TILDE}" * 36]
_INVALID_TIMESTAMPS = [
    *(None, "", "174100000", "17410000000"),
    *(" 174100000", "174100000\n", "1.741000E9", "2025-03-03", "١٧٤١٠٠٠٠٠٠"),
]
_MALFORMED_LINES = [
    *("", " \t", "{", "}", "{,}", "null", "42"),
    *("[]", "[null]", "[1, 2]", "[[{}]]", "[{}, {}]", "{}", "<eof>"),
]


def write_tables(folder, tables):
    """Write row tuples as the marketplace's Parquet tables. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )


def write_edge_case_dataset(folder, seed=7):
    rng = random.Random(seed)
    auction_starts = {
        number: T0 + rng.randrange(62 * 4) * 6 * HOUR + rng.choice([-1, 0, 0, 900])
        for number in range(160)
    }
    auction_starts |= {
        160 + index: T0 + days * DAY - offset
        for index, (days, offset) in enumerate(_get_boundary_offsets())
    }
    auction_starts |= {number: T0 + 20 * DAY + number for number in range(200, 230)}
    bids = _bids(rng, auction_starts)
    write_tables(
        folder,
        {
            "bids": bids,
            "bid_lines": _generate_bid_lines(
                rng, rng.sample(bids, 150) + _bids(rng, auction_starts)[:300]
            ),
            "traders": _generate_traders(rng, range(70)),
            "trader_lines": _generate_trader_lines(
                _generate_traders(rng, range(5, 78))
            ),
            "vehicle_messages": _generate_messages(rng, auction_starts),
            "ranked_traders": _history(rng),
            "account_reviews": _generate_reviews(random.Random(seed), bids),
            "vehicle_categories": [
                ("Van",),
                ("VAN",),
                ("Coupé",),
                ("Estate",),
                ("Quad",),
            ],
        },
    )


def _get_boundary_offsets():
    return [(days, offset) for days in (7, 29, 42) for offset in (0, 1)] + [
        (56, 6 * HOUR),
        (56, 6 * HOUR + 1),
    ]


def _bids(rng, auction_starts):
    bid_events = []
    for _ in range(1500):
        trader_key = 0 if rng.random() < 0.33 else rng.randrange(75)
        vehicle_key = 0 if rng.random() < 0.33 else rng.randrange(150)
        bid_events.append(
            (
                auction_starts[vehicle_key] + rng.choice(_DELAYS),
                trader(trader_key),
                vehicle(vehicle_key),
            )
        )
    # Bursts that cross an hour boundary and midnight, and one that misses the threshold by a second.
    for trader_key, start, step in (
        (1, T0 + HOUR - 30, 5),
        (2, T0 + DAY - 20, 6),
        (3, T0 + WEEK, 60 / 9),
    ):
        bid_events += [
            (start + round(index * step), trader(trader_key), vehicle(900 + index))
            for index in range(10 + trader_key % 3)
        ]
    # A chain of traders whose bids overlap with their neighbours', plus identical accounts inside and outside it.
    for trader_key, start in [(100 + index, 3 * index) for index in range(12)] + [
        (120, 6),
        (121, 6),
        (130, 80),
        (131, 80),
    ]:
        bid_events += [
            (T0 + offset, trader(trader_key), vehicle(1000 + offset))
            for offset in range(start, start + 8)
        ]
    bid_events += [(T0, trader_id, vehicle(1)) for trader_id in _UNICODE_IDS]

    bids = []
    for time, trader_key, vehicle_key in bid_events + rng.sample(bid_events, 200):
        delivery_index = min(
            -((T0 - time) // (12 * HOUR)) + rng.choice(_DELIVERY_LAGS), 112
        )
        micros = (T0 + delivery_index * 12 * HOUR) * MICROS_PER_SECOND + (
            delivery_index < 112
        ) * rng.choice([0, 0, 0, 1])
        bids.append((str(time), trader_key, vehicle_key, micros))
    bids += [bids[0]] * 400
    edge_case_times = [
        "0000000001",
        "+000000001",
        "-000000001",
        "0000000000",
        "9999999999",
        *_INVALID_TIMESTAMPS,
    ]
    bids += [
        (time, trader(4), vehicle(2), T0 * MICROS_PER_SECOND)
        for time in edge_case_times
    ]
    for invalid_id in (None, "", "short", trader(1) + " "):
        bids += [
            (str(T0), invalid_id, vehicle(2), 0),
            (str(T0), trader(4), invalid_id, 0),
        ]
    rng.shuffle(bids)
    return bids


def _generate_bid_lines(rng, bids):
    lines = list(_MALFORMED_LINES)
    for time, trader_id, vehicle_id, _ in bids + [
        (time, trader(4), vehicle(2), None) for time in _INVALID_TIMESTAMPS
    ]:
        record = {
            "bidding_timestamp": time,
            "trader_id": trader_id,
            "vehicle_id": vehicle_id,
        }
        line = json.dumps(record)
        variants = [
            line[: rng.randrange(1, len(line))],
            json.dumps([record, record | {"vehicle_id": "short"}]),
            json.dumps([record, 3]),
            json.dumps(
                record | {"bidding_timestamp": T0, "client": {"trader_id": "nested"}}
            ),
            line.replace("trader_id", "Trader_ID"),
            line.replace("-", "\\u002d"),
            '{"vehicle_id": "replaced", ' + line[1:],
            line[:-10] + "\\q}",
            f"  {line} \r",
        ]
        lines.append(rng.choice(variants) if rng.random() < 0.4 else line)
    return [(line,) for line in lines]


def _generate_traders(rng, numbers):
    ids = [trader(number) for number in numbers]
    ids += rng.sample(ids, 15) + [None, "short", trader(1) + " "]
    records = [
        (trader_id, rng.choice(["Firm", None]), rng.choice(_SPECIALISATIONS))
        for trader_id in ids
    ]
    return (
        records
        + records[-6:]
        + [(trader_id, "Wide", "Wide") for trader_id in _UNICODE_IDS]
    )


def _generate_trader_lines(traders):
    lines = [
        json.dumps(dict(zip(SCHEMAS["traders"], row, strict=True))).replace("/", "\\/")
        for row in traders
    ]
    return [(line,) for line in [lines[0][:-2], *lines[1:], *_MALFORMED_LINES]]


def _generate_messages(rng, auction_starts):
    messages = []
    for number, start_time in auction_starts.items():
        for lag in [0] + rng.sample([0, 1, 1000, DAY], rng.choice([0, 0, 1, 2])):
            fields = {
                "vehicle_id": vehicle(number),
                "category": rng.choice(_CATEGORIES),
                "brand": rng.choice(["Acme", "Zenith", None, 7]),
                "model": rng.choice(["One", "Two", None, True]),
                "year": rng.choice(
                    ["2019", 2021, " 2019", "+2019", 2019.5, None, "9" * 18]
                ),
                "mileage": rng.choice(
                    ["-5", 120000, "12 km", "", "9" * 19, "007", "-" + "9" * 18]
                ),
            }
            messages.append(
                (
                    (start_time + lag) * MICROS_PER_SECOND
                    + rng.choice([0, 0, 400_000, 600_000]),
                    payload(**fields),
                )
            )
    edge_cases = [
        None,
        b"",
        b"42",
        b"null",
        b"{}",
        b"[{}]",
        b'{"category": "Van", ',
        b'{"category": "Van", "brand": "\xff"}',
    ]
    edge_cases += [
        payload(category="Van"),
        payload(category="Van", vehicle_id='é"\\\t'),
    ]
    edge_cases += [payload(Category="Van", vehicle_id=5)]
    edge_cases += [
        b'{"category": "Estate",\n "category": "Van", "seller": {"vehicle_id": "nested"}}'
    ]
    messages += [((T0 + 30 * DAY) * MICROS_PER_SECOND, value) for value in edge_cases]
    messages += [
        (time * MICROS_PER_SECOND, payload(category="Van", vehicle_id=vehicle(999)))
        for time in (-1, T0 + 900 * DAY)
    ]
    rng.shuffle(messages)
    return [
        (3 * index - 50, micros, value)
        for index, (micros, value) in enumerate(messages)
    ]


def _generate_reviews(rng, bids):
    trader_ids = list(dict.fromkeys(trader_id for _, trader_id, _, _ in bids))
    verdicts = [
        "cleared",
        "cleared",
        "Cleared",
        "sham",
        " SHAM",
        "scripted",
        "undecided",
        None,
    ]
    return [
        (
            review_id,
            rng.choice(trader_ids),
            (T0 + rng.randrange(2)) * MICROS_PER_SECOND,
            rng.choice(verdicts),
        )
        for review_id in range(len(trader_ids))
    ]


def _history(rng):
    days = [-400, 1, 1.25, 9, 20, 28.75, 29, 45, 60]
    run_times = [int((T0 + day * DAY) * MICROS_PER_SECOND) for day in days] + [
        (T0 + 9 * DAY) * MICROS_PER_SECOND + 500_000
    ]
    history = []
    for run_time in run_times:
        for category in ["Van", *rng.sample(["Coupé", "Estate", "van", ""], 3)]:
            history.append(
                (category, format_trader_list(*rng.choices(range(12), k=6)), run_time)
            )
    latest_run_time = max(run_times)
    history += [
        history[4],
        ("Van", format_trader_list(3, 40), latest_run_time),
        ("Retired", "[]", run_times[1]),
    ]
    return history + [("Estate", f"[, {trader(50)}, , unvalidated]", latest_run_time)]
