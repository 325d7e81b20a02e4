"""Schema-valid edge-case rows. All of them, including the malformed payloads, are synthetic test data.

Values are sampled from small pools so that nulls, duplicates, ties and near matches are common.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rollforward.plans.games.model import MEASURES
from rollforward.sources.raw import RAW_TABLES

TEXTS = [
    None,
    "",
    "a",
    "A",
    "a ",
    " a",
    "007",
    "7",
    'x,"y"',
    "back\\slash",
    "two\nlines",
    "é",
    "\uff5e",
    "\U0001f600",
]
HOSTS = [
    None,
    "",
    "a.b.example",
    "A.B.Example",
    "a.b.example ",
    "c.b.example",
    "bare",
    "É.İ",
    "dot.",
    "orielvane.test",
]
ADDRESSES = [None, "", "10.0.0.1", "10.0.0.1 ", "2001:db8::1", "ünknown"]
LINKS = [
    None,
    "",
    "plain",
    "://",
    "https:///x",
    "HTTPS://Find.Example:80/q",
    "a://b?c://d",
    "x://É.example#top",
]
INVALID_EVENT_TIMES = [
    None,
    "",
    "2023-02-30 01:00:00",
    "2023-1-2 03:00:00",
    "2023-01-0",
    "02/01/2023",
    " 2023-01-02",
]
INVALID_EVENT_TIMES += ["2023-13-01"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2023-02-07T10:00:00Z",
    "2023-02-30T10:00:00.000Z",
    "2023-02-07T24:00:00.000Z",
]
INVALID_TIMESTAMPS += [
    "2023-02-07T10:00:60.000Z",
    "2023-02-07 10:00:00.000Z",
    "2023-02-07T10:00:00.000Z\n",
]
NON_OBJECT_JSON = [None, "", " ", "null", "7", '"x"', "[]", '[{"ip":"1"}]']
NON_OBJECT_JSON += [
    '{"ip":"1"',
    '{"ip":"1"} x',
    "{'ip':'1'}",
    "{},{}",
    '{"ip":"1"},{}] junk',
    '{},{"ip":""}]',
]
MINUTES_PLAYED_VALUES = [
    None,
    "",
    "12",
    "0:20",
    "34:30",
    "1:75",
    "-3:10",
    "34.0:30",
    "1:2:3",
    ":5",
    "5:",
    "5\n",
    "٣",
    "99999999999",
]
COMMENTS = [None, "", "DNP - rest", "dnp", "DND/NWT", "NWT"]


def write_edge_case_tables(sample_dir: str, output_dir: Path, seed: int = 7) -> None:
    """Write each sample table to ``output_dir`` with edge-case rows appended."""
    rng = random.Random(seed)
    rows_by_table = generate_edge_case_rows(rng)
    cutoffs = [
        datetime(2023, month, day, tzinfo=UTC)
        for month, day in [(1, 4), (2, 2), (2, 4)]
    ]
    arrival_times = cutoffs + [cutoff - timedelta(microseconds=1) for cutoff in cutoffs]
    rows_by_table["web_event_arrivals"] = [
        {"arrival_id": -1 - index, "arrived_at": rng.choice(arrival_times), **event}
        for index, event in enumerate(rows_by_table["web_events"])
    ]
    for table in RAW_TABLES:
        schema = to_arrow_schema(table.schema)
        sample = pq.read_table(f"{sample_dir}/{table.name}.parquet").cast(schema)
        edge_cases = pa.Table.from_pylist(rows_by_table[table.name], schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{table.name}.parquet"
        )


def generate_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    def generate_rows(count: int, **pools: object) -> list[dict]:
        return [
            {column: rng.choice(pool) for column, pool in pools.items()}
            for _ in range(count)
        ]

    def generate_keyed_rows(
        key_column: str, keys: object, **pools: object
    ) -> list[dict]:
        return [
            {key_column: key, **row}
            for key, row in zip(keys, generate_rows(len(keys), **pools))
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 5) + [rows[0]] * (len(rows) // 2)

    days = [
        date(2022, 11, 28) + timedelta(days=offset)
        for offset in [0, *range(28, 76), 95]
    ]
    event_times = [
        f"{day}{time_suffix}"
        for day in days
        for time_suffix in ("", " 10:00:00", "T99")
    ] + INVALID_EVENT_TIMES * 3
    team_ids = [None, 1, 1, 2, 3, -4]
    gamertags = TEXTS[:9]
    map_ids = ["", "m/1", "M/1", "a=b", "100%", "é 1"]
    match_ids = ["", *(f"match {n}" for n in range(24))]
    medal_ids = ["", "007", "7", "10", "9"]
    small_ints = [None, 0, 1, 2, -1]
    return {
        "web_events": with_duplicates(
            generate_rows(
                1500,
                url=[
                    None,
                    "",
                    "/",
                    "/pricing",
                    "/pricing",
                    "/Pricing",
                    "/signup",
                    "/signup",
                    "/checkout",
                    "/checkout",
                ],
                referrer=[None, ""],
                user_id=[None, -4, -1, 0, 1, 1, 1, 2, 3, 2**62 + 1],
                device_id=[None, -1, 1, 2, 3, 4, 99],
                host=HOSTS,
                event_time=event_times,
            )
            + generate_rows(
                80,
                user_id=range(100, 160),
                device_id=[None, *range(100, 160)],
                host=HOSTS,
                event_time=event_times,
            )
        ),
        "devices": generate_rows(
            9,
            device_id=[-1, 1, 2, 3],
            browser_type=[None, "", "Lumo", "lumo", "(unknown)"],
        )
        + [{"device_id": device_id} for device_id in (4, *range(100, 150))],
        "traffic_messages": _generate_messages(rng),
        "ip_locations": generate_keyed_rows(
            "ip",
            ADDRESSES[1:5],
            status_code=[200, 200, 429],
            country_code=TEXTS,
            region_name=TEXTS,
            city_name=TEXTS,
        ),
        "actor_films": with_duplicates(
            generate_rows(
                260,
                actorid=TEXTS,
                actor=[None, None, None, "Ann", "ann"],
                filmid=TEXTS[:5] + TEXTS[-2:],
                film_year=[None, 1968, 1969, 1970, 1971, *range(2015, 2025)],
                votes=small_ints,
                rating=[None, 6.0, 6.1, 7.0, 7.5, 8.0, 8.1],
            )
            + generate_keyed_rows(
                "actorid",
                [f"debut {n}" for n in range(20)],
                filmid="pqrs",
                film_year=[1970, *range(2016, 2024)],
            )
        ),
        "games": generate_keyed_rows(
            "game_id",
            range(300),
            game_date_est=[
                None,
                *(date(2018, 1, 1) + timedelta(days=40 * n) for n in range(40)),
            ],
            season=[None, 2011, 2019, 2020, 2021, 2022, 2024],
            **dict.fromkeys(
                ["home_team_id", "visitor_team_id", "team_id_home", "team_id_away"],
                team_ids,
            ),
            **dict.fromkeys(["pts_home", "pts_away"], [None, 0, 10, 11, 21]),
            home_team_wins=[None, 0, 0, 1, 1, 1, 2],
        ),
        "game_details": with_duplicates(
            generate_rows(
                900,
                game_id=[*range(40), 999],
                team_id=team_ids[1:],
                team_abbreviation=TEXTS[:4] + ["(overall)"],
                player_id=[1, 1, 1, 2, 3, -4],
                player_name=TEXTS[:4],
                start_position=[None, "", "F", "f"],
                comment_text=COMMENTS,
                min_played=MINUTES_PLAYED_VALUES,
                **(
                    dict.fromkeys(MEASURES, small_ints)
                    | {"pts": [None, -1, 0, 10, 11, 11, 30, 30]}
                ),
            )
        ),
        "arena_matches": generate_keyed_rows(
            "match_id",
            match_ids[:-2],
            mapid=[None, "unlisted", *map_ids],
            playlist_id=TEXTS[:5],
            game_variant_id=TEXTS,
            completion_date=[
                None,
                *(
                    datetime(2022, 10, 2, tzinfo=UTC) - timedelta(microseconds=n)
                    for n in (0, 1)
                ),
            ],
        ),
        "match_details": with_duplicates(
            generate_rows(
                200,
                match_id=match_ids,
                player_gamertag=gamertags,
                player_total_kills=[*small_ints, 90],
                player_total_deaths=[None, 0, 0, 1],
                did_win=small_ints,
                team_id=TEXTS,
            )
        ),
        "medals_matches_players": with_duplicates(
            generate_rows(
                300,
                match_id=match_ids,
                player_gamertag=gamertags,
                medal_id=[None, "x", *medal_ids],
                medal_count=small_ints,
            )
        ),
        "medals": generate_keyed_rows(
            "medal_id",
            medal_ids,
            classification=[None, "", "Odd"],
            description=TEXTS,
            medal_name=[None, "Killing Spree", "Killing Spree", "killing spree"],
        ),
        "maps": generate_keyed_rows(
            "mapid",
            [*map_ids, "unplayed"],
            map_name=TEXTS,
            description=[*TEXTS, "a\r\nb", '\\"'],
        ),
    }


def _generate_messages(rng: random.Random) -> list[dict]:
    """Generate out-of-order events around two midnights at multiples of half the session gap, some offset by 1 ms."""
    midnight = datetime(2023, 2, 8, tzinfo=UTC)
    payloads = list(NON_OBJECT_JSON) + [" {} "]
    for _ in range(700):
        offset = timedelta(days=rng.choice([-1, 0]), seconds=150 * rng.randint(-8, 8))
        offset += timedelta(milliseconds=rng.choice([0, 0, 1]))
        timestamp = (
            (midnight + offset)
            .isoformat(timespec="milliseconds")
            .replace("+00:00", "Z")
        )
        fields = {
            "ip": rng.choice(ADDRESSES + ADDRESSES[2:3] * 5),
            "host": rng.choice(HOSTS + HOSTS[-1:] * 8),
            "event_time": (
                timestamp if rng.random() < 0.9 else rng.choice(INVALID_TIMESTAMPS)
            ),
            "url": rng.choice(TEXTS),
            "referrer": rng.choice(LINKS),
            "user_agent": rng.choice(TEXTS),
            "headers": rng.choice(
                [None, "", "{", '{"accept-language":"fr"}', '{"Accept-Language":"fr"}']
            ),
            "IP": [1, {"nested": None}],
        }
        included_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.97
        }
        payloads.append(json.dumps(included_fields, ensure_ascii=rng.random() < 0.5))
    burst_event = {
        "ip": "10.0.0.1",
        "host": "bare",
        "url": "/",
        "event_time": "2023-02-07T23:59:00.000Z",
    }
    payloads += (
        rng.sample(payloads, 60)
        + [json.dumps(burst_event | {"url": "/" * 40_000})]
        + [json.dumps(burst_event)] * 500
    )
    rng.shuffle(payloads)
    arrival_times = [midnight + timedelta(hours=hours) for hours in range(-24, 25, 12)]
    return [
        {
            "message_id": index - 50,
            "arrived_at": rng.choice(arrival_times),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]
