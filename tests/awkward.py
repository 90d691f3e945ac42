"""A small edge-case export: hot keys, duplicates, ties, polar coordinates, day boundaries and exact threshold values.

All data, including the corrupted messages, is synthetic.
"""

import json
import math
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from nearcast import schemas
from nearcast.functions.times import DAY, MIN_EPOCH_SECONDS, HOUR, MAX_EPOCH_SECONDS
from nearcast.queries.export import EXPORTED_AT as NOW

SCHEMAS = {
    "ping_topic": schemas.TOPIC_RECORD_SCHEMA,
    "campaign_topic": schemas.TOPIC_RECORD_SCHEMA,
    "subscription_topic": schemas.TOPIC_RECORD_SCHEMA,
    "producer_lines": schemas.FEED_LINE_SCHEMA,
    "marketing_companies": schemas.PLACED_CAMPAIGN_SCHEMA,
    "subscribers_restaurants": schemas.SUBSCRIBER_SCHEMA,
    "subscribers_feedback": schemas.FEEDBACK_TABLE_SCHEMA,
    "feedback_replies": schemas.FEEDBACK_REPLY_SCHEMA,
}
TOWNS = [
    (48.1, 11.5),
    (0.0, 0.0),
    (10.6, 180.0),
    (-70.0, -180.0),
    (90.0, 0.0),
    (-89.995, 40.0),
]
CLIENTS = [
    schemas.ANONYMOUS_CLIENT_ID,
    "",
    " pad ",
    "😀😀😀😀😀😀a",
    "😀😀😀😀😀😀b",
    "7",
]
CLIENTS += [f"client{i}" for i in range(6)] + [f"{i:02d}-client" for i in range(40)]
RESTAURANTS = ["chain", "CHAIN", "", "5", "～", "😀"] + [f"r{i}" for i in range(10)]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "plain",
    "null",
    "5",
    "[]",
    '[{"client_id": "7"}]',
    '{"client_id": "7',
    "{}",
    "{} {}",
]
TEXTS = [
    "two for one",
    'say "hi": {now}',
    "line\nbreak \\ 🍜",
    "",
    " ",
    "courier came late",
    "Too many messages!",
]


def write_export(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all eight tables as Parquet; omitted tables are empty. Input timestamps are epoch microseconds."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    feedback = _make_feedback(rng)
    return {
        "ping_topic": _topic(rng, _make_pings(rng)),
        "campaign_topic": _topic(
            rng, [_make_campaign_message(rng) for _ in range(300)]
        ),
        "subscription_topic": _topic(
            rng, [_make_subscription_event(rng) for _ in range(400)]
        ),
        "producer_lines": _make_feed_lines(rng),
        "marketing_companies": _make_placed_campaigns(rng),
        "subscribers_restaurants": _make_subscribers(rng),
        "subscribers_feedback": feedback,
        "feedback_replies": _make_replies(rng, feedback),
    }


def step(
    position: tuple[float, float], metres: float, bearing: float
) -> tuple[float, float]:
    """Return the destination point `metres` from `position` along `bearing` (radians from north)."""
    lat = math.radians(position[0])
    lon = math.radians(position[1])
    arc = metres / 6_371_000
    north = math.sin(arc) * math.cos(bearing)
    east = math.sin(arc) * math.sin(bearing)
    x = math.cos(lat) * math.cos(arc) - math.sin(lat) * north
    z = math.sin(lat) * math.cos(arc) + math.cos(lat) * north
    new_lon = (math.degrees(lon + math.atan2(east, x)) + 180) % 360 - 180
    return math.degrees(math.atan2(z, math.hypot(x, east))), new_lon


def random_point_near(
    rng: Random, position: tuple[float, float], max_metres: float
) -> tuple[float, float]:
    return step(position, rng.uniform(0, max_metres), rng.uniform(0, math.tau))


def _topic(
    rng: Random, messages: list[tuple[float, str | None, str | None]]
) -> list[tuple]:
    """Build Kafka records in random order from (arrival, key, value) messages, adding some malformed payloads."""
    messages = messages + [
        (rng.choice(messages)[0], rng.choice(messages)[1], value)
        for value in MALFORMED_PAYLOADS
    ]
    offsets, records = [60, 2**40, 0], []
    for arrival_time, key, value in sorted(messages, key=lambda message: message[0]):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 12 + [2, 64, 130])
        encoded = [None if text is None else text.encode() for text in (key, value)]
        records.append(
            (
                *encoded,
                "made.up",
                partition,
                offsets[partition],
                int(arrival_time * 1000) * 1000,
                1,
            )
        )
    rng.shuffle(records)
    return records


def _make_fuzzed_json(rng: Random, fields: dict) -> str:
    """Serialize `fields` as JSON, occasionally with one field missing, null, mistyped, duplicated or nested."""
    name = rng.choice(list(fields))
    mutation = rng.randrange(60)
    if mutation == 0:
        fields = {key: value for key, value in fields.items() if key != name}
    elif mutation < 4:
        fields = fields | {
            name: rng.choice([None, "12", "NaN", True, [1], {"a": 1}, 2.5, 5])
        }
    elif mutation < 6:
        fields = fields | {"topic": {name: "}"}, name.upper(): 1, "": None}
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    return {
        6: f'{{"{name}": "first", {text[1:]}',
        7: f'{text[:-1]}, "{name}": "7"}}',
        8: f" {text}\t",
    }.get(mutation, text)


def _make_pings(rng: Random) -> list[tuple]:
    def make_message(client_id, event_time, position, delay):
        fields = {
            "client_id": client_id,
            "timestamp": event_time,
            "lat": position[0],
            "lon": position[1],
        }
        return int(event_time) + delay, client_id, _make_fuzzed_json(rng, fields)

    pings = []
    for client_id in [*CLIENTS, None] * 3:
        event_time = (
            NOW
            - rng.randrange(1, 9) * DAY
            + rng.choice([-4000, -1800, -600, -1, 0, 9 * HOUR, 18 * HOUR])
        )
        position = random_point_near(
            rng, rng.choice(TOWNS), rng.choice([60, 300, 1500])
        )
        for _ in range(rng.randrange(1, 25)):
            delay = rng.choice(
                [
                    0,
                    0.5,
                    1,
                    1,
                    2,
                    30,
                    300,
                    599.999,
                    600,
                    600.001,
                    -600,
                    -600.001,
                    2 * DAY,
                ]
            )
            pings.append(
                make_message(
                    client_id,
                    event_time + rng.choice([0, 0.25, 0.999]),
                    position,
                    delay,
                )
            )
            event_time += rng.choice(
                [0, 1, 60, 60, 200, 300, 300, 599, 600, 601, 1800, 1801]
            )
            position = random_point_near(
                rng, position, rng.choice([0, 20, 60, 60, 120, 250, 1500])
            )

    # One device follows a random walk for two days with no inactivity gap.
    position = TOWNS[0]
    for event_time in range(NOW - 4 * DAY - HOUR, NOW - 2 * DAY + HOUR, 450):
        position = random_point_near(rng, position, 45)
        fields = dict(
            zip(schemas.CLIENT_PING_SCHEMA.names, ("busy", event_time, *position))
        )
        pings.append((event_time + 1, "busy", json.dumps(fields)))
    pings += [pings[-100]] * (len(pings) // 2)

    for event_time in [
        -2.5,
        -0.5,
        0,
        0.5,
        MIN_EPOCH_SECONDS,
        MIN_EPOCH_SECONDS - 1,
        MAX_EPOCH_SECONDS + 0.5,
        MAX_EPOCH_SECONDS + 1,
        NOW * 1000,
    ]:
        pings.append(
            make_message(
                "bad-clock", event_time, TOWNS[0], NOW + 2 * DAY - int(event_time)
            )
        )
    for i, position in enumerate(
        [
            *TOWNS,
            (10.6, -180),
            (-0.0, -0.0),
            (-90, 180),
            (90.001, 0),
            (0, 360),
            (1e300, 0),
        ]
    ):
        pings += [
            make_message(client_id, NOW - HOUR + i, position, 1)
            for client_id in CLIENTS[:7]
        ]
    return pings


def _make_campaign_message(rng: Random) -> tuple:
    arrival_time = NOW - rng.randrange(9) * DAY + rng.choice([-HOUR, -600, -599.5, 0])
    timestamps = [
        int(arrival_time) + delta for delta in (-DAY, -HOUR, -1, 0, 1, 2, HOUR, DAY)
    ] + [NOW - 1, NOW, NOW + 1]
    restaurant_id = rng.choice(RESTAURANTS + ["chain"] * 8)
    fields = [
        restaurant_id,
        rng.choice([f"c{rng.randrange(90)}", f"c{rng.randrange(90)}", "hot"]),
        rng.choice(TEXTS),
        "owner",
        "owner@example.com",
        rng.choice([*timestamps, NOW - 40 * DAY, NOW - 9 * DAY, -(2**63), 2**63 - 1]),
        rng.choice(
            [
                *timestamps,
                *[NOW + DAY, NOW + 40 * DAY] * 4,
                NOW * 1000,
                -(2**63),
                2**63 - 1,
                2**63,
            ]
        ),
        NOW - rng.randrange(3),
    ]
    key = rng.choice([restaurant_id, None])
    return (
        arrival_time,
        key,
        _make_fuzzed_json(
            rng, dict(zip(schemas.CAMPAIGN_MESSAGE_SCHEMA.names, fields))
        ),
    )


def _make_subscription_event(rng: Random) -> tuple:
    subscription_id = rng.choice([1, 1, rng.randrange(90), rng.randrange(90), 2**31])
    price = rng.choice(
        [9.5] * 5 + [10]
        if subscription_id == 1
        else [None, 0, -0.0, -3, 9.5, 1e6, rng.randrange(99) / 4]
    )
    currency = rng.choice(
        [None] * 9 + ["EUR"]
        if subscription_id == 1
        else [None, "EUR", " eur ", "\teur", "é", "É", ""]
    )
    value = _make_fuzzed_json(
        rng,
        dict(
            zip(
                schemas.SUBSCRIPTION_EVENT_SCHEMA.names,
                (subscription_id, "plan", TEXTS[2], price, currency),
            )
        ),
    )
    arrival_time = NOW - rng.randrange(12)
    key = rng.choice([str(subscription_id)] * 9 + ["", None])
    return arrival_time, key, rng.choice([value] * 9 + [None])


def _make_feed_lines(rng: Random) -> list[tuple]:
    lines = [
        rng.choice(["key:", "key: ", "ключ:", ":", ""]) + _make_campaign_message(rng)[2]
        for _ in range(60)
    ]
    return [
        (3 * i, line)
        for i, line in enumerate(lines * 2 + ["", ":", "::", " ", "no colon", "key:"])
    ]


def _make_placed_campaigns(rng: Random) -> list[tuple]:
    points = [
        random_point_near(rng, town, 3000) for town in TOWNS for _ in range(14)
    ] + TOWNS
    points += [random_point_near(rng, TOWNS[0], 200)] * 30
    points += [
        (None, 0.0),
        (0.0, None),
        (math.nan, 0.0),
        (0.0, math.inf),
        (91.0, 0.0),
        (-0.0, -0.0),
        (10.6, -180.0),
    ]
    rng.shuffle(points)

    def random_timestamp(day_offsets: list[int | None]) -> int | None:
        day_offset = rng.choice(day_offsets)
        return (
            None
            if day_offset is None
            else (NOW + day_offset * DAY) * 1_000_000 + rng.choice([0, 0, 1])
        )

    start_offsets = [-9, -6, -5, -3, 0, None]
    end_offsets = [-5, -3, 0, 5, 5, None]
    return [
        (
            7 * i - 20,
            rng.choice([*TEXTS, None]),
            "text",
            random_timestamp(start_offsets),
            random_timestamp(end_offsets),
            *point,
        )
        for i, point in enumerate(points)
    ]


def _make_subscribers(rng: Random) -> list[tuple]:
    rows = [
        (rng.choice([*CLIENTS, None]), rng.choice([*RESTAURANTS, None]))
        for _ in range(50)
    ]
    rows += [(client_id, "chain") for client_id in CLIENTS] + [
        ("busy", restaurant_id) for restaurant_id in RESTAURANTS
    ]
    rows += [
        (client_id, restaurant_id)
        for client_id in CLIENTS[:9]
        for restaurant_id in RESTAURANTS[3:12]
        if rng.random() < 0.8
    ]
    rows += [
        (client_id, restaurant_id)
        for client_id in CLIENTS[:5]
        for restaurant_id in ("twin a", "twin b")
    ]
    return rows + rows[:40] + [("never-online", "chain"), ("bad-clock", "chain")]


def _make_feedback(rng: Random) -> list[tuple]:
    rows = []
    for row_id in rng.sample(range(-5, 2000), 500):
        sent_at = NOW - rng.randrange(14) * DAY - rng.choice([0, 1, HOUR])
        period = [
            sent_at + rng.choice(deltas) for deltas in ([-9, -9, -1, 0], [9, 9, 1, 0])
        ]
        random_key = (f"c{rng.randrange(120)}", rng.choice(CLIENTS))
        campaign_id, client_id = rng.choice([("hot", "busy"), random_key, random_key])
        message = (
            rng.choice(RESTAURANTS),
            campaign_id,
            rng.choice(TEXTS),
            "owner",
            "contact",
            *period,
            sent_at,
        )
        rows.append(
            (row_id, *message, client_id, sent_at, rng.choice(TEXTS + [None] * 14))
        )
    return rows


def _make_replies(rng: Random, feedback: list[tuple]) -> list[tuple]:
    rows = []
    for reply_id in range(200):
        trigger = dict(zip(schemas.FEEDBACK_TABLE_SCHEMA.names, rng.choice(feedback)))
        delay_us = rng.choice(
            [-1, 0, 10**6, DAY * 10**6, DAY * 10**6 + 999_999, (DAY + 1) * 10**6]
        )
        row = [
            trigger["client_id"],
            trigger["adv_campaign_id"],
            trigger["trigger_datetime_created"] * 10**6 + delay_us,
        ]
        row.append(rng.choice(TEXTS))
        if rng.random() < 0.2:
            row[rng.randrange(4)] = None
        rows.append((reply_id, *row))
    return (
        rows
        + [rows[3]] * 80
        + rows[:20]
        + [(900, "stranger", "c1", NOW * 10**6, "who?")]
    )
