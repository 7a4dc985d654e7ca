"""Generate small tables of edge-case rows. All data, including the malformed JSON, is synthetic.

Values have low cardinality and timestamps are close together, so ties, duplicates and boundary cases are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldfold.sources.tables import SCHEMAS

# 2020-03-08 02:00:00 UTC, a wall-clock time that falls in the DST gap of the test session's time zone.
DST_GAP_EPOCH = 1583632800
NEW_YEAR_EPOCH = 1577836800

ADDRESSES = [f"10.0.0.{octet}" for octet in range(1, 15)]
HOSTS = [
    "testhost1",
    "TestHost1 ",
    "up.bad.test",
    "notbad.test",
    "bad.test",
    "x",
    "ann",
    "😀.test",
    "￮.test",
]
USERS = ["ann", " Ann", "ann", "éve", "éve", "ЖУК", "a:b"]
PROGRAMS = ["sh.exe", "sh.exe", "SH.EXE ", "edit.exe", "zip.exe"]
MALFORMED_VALUES = [
    None,
    None,
    "",
    " ",
    "n/a",
    "-1",
    "080",
    "80\n",
    "٨٠",
    "9" * 19,
    "9" * 13,
    'say "hi", \\ then\r\nEnCoDeD ',
    "::1",
    "10.0.0.256",
    "010.0.0.1",
    "\tann",
    "poſt",
    "\x00",
]
RARE_KEYS = [
    "count",
    "group",
    "ip_src",
    "Alias.Host",
    "session.id",
    "analyst note",
    "größe.kb",
    "a`b",
    "fields",
    "",
]

URL = "https://metadb.example:8443/api"
VERBS = ["get"] * 8 + ["post", "put"]
LIMITS = [None, None, -1, 0, 1, 2]
NOW = datetime(2020, 3, 9)


def _make_session(rng: random.Random, session_id: int) -> list[tuple[str, str | None]]:
    base_epoch = rng.choice(
        [
            DST_GAP_EPOCH,
            DST_GAP_EPOCH,
            DST_GAP_EPOCH,
            NEW_YEAR_EPOCH - 60,
            NEW_YEAR_EPOCH + 7 * 86400 - 61,
        ]
    )
    offset = rng.choice(
        [0, 0, 1, 59, 60, 61, 299, 300, 600, 601, 1501, 2402, 3600, 3601]
    )
    pairs = [
        ("sessionid", str(session_id)),
        ("time", str(base_epoch + offset)),
        ("alias.host", rng.choice(HOSTS)),
    ]
    pairs += [
        ("ip.src", rng.choice(ADDRESSES[:4])),
        ("size", rng.choice(["60", "1500"])),
    ]
    kind = rng.choice(["inbound", "outbound", "lateral", "endpoint", "login"])
    if kind == "endpoint":
        pairs += [
            ("device.type", "endpoint"),
            ("action", "createprocess"),
            ("user.src", rng.choice(USERS)),
        ]
        for side in ("src", "dst"):
            pairs += [
                (f"filename.{side}", rng.choice(PROGRAMS)),
                (f"checksum.{side}", rng.choice(["aa", "AA", "bb"])),
            ]
        pairs.append(
            (
                "param.dst",
                f"--port {rng.randrange(99)} "
                + "x" * rng.choice([1, 3000])
                + " -Encoded",
            )
        )
    elif kind == "login":
        pairs += [
            ("device.type", "authlog"),
            ("action", "login"),
            ("user.src", rng.choice(USERS)),
        ]
        pairs += [
            ("outcome", rng.choice(["success", "failure"])),
            ("ip.dst", rng.choice(ADDRESSES[:8])),
        ]
    elif kind == "lateral":
        pairs += [
            ("direction", kind),
            ("service", "445"),
            ("tcp.dstport", "445"),
            ("ip.dst", rng.choice(ADDRESSES)),
        ]
    else:
        pairs += [
            ("direction", kind),
            ("service", rng.choice(["80", "80", "0080", "0"])),
        ]
        pairs += [
            ("action", rng.choice(["post", "POST"])),
            ("extension", rng.choice(["php", "php", "PHP"])),
        ]
        pairs.append(("ip.dst", rng.choice(ADDRESSES[:2])))
    pairs += [
        (key, rng.choice([value, *MALFORMED_VALUES]))
        for key, value in pairs
        if rng.random() < 0.1
    ]
    pairs += [
        (key, rng.choice(MALFORMED_VALUES)) for key in RARE_KEYS if rng.random() < 0.05
    ]
    pairs = [pair for pair in pairs if rng.random() > 0.03]
    rng.shuffle(pairs)
    return pairs


def _make_beacon_session(index: int) -> list[tuple[str, str | None]]:
    timestamp = DST_GAP_EPOCH + index * 600 + index % 3
    return [
        ("direction", "outbound"),
        ("ip.src", "10.9.9.9"),
        ("ip.dst", "192.0.2.1"),
        ("time", str(timestamp)),
    ]


def _make_scan_session(index: int) -> list[tuple[str, str | None]]:
    timestamp = DST_GAP_EPOCH + index * 50
    return [
        ("direction", "lateral"),
        ("ip.src", "10.8.8.8"),
        ("ip.dst", f"10.7.0.{index % 19}"),
        ("time", str(timestamp)),
    ]


def _make_upload_rows(first_id: int) -> list[tuple]:
    """Build daily uploads for one source IP, with one total exactly five times the peak, two above that, and a tie."""
    uploads = [
        (0, 10, "a"),
        (1, 10, "a"),
        (2, 9, None),
        (3, 50, "a"),
        (7, 200, "c"),
        (7, 200, "b"),
        (7, 999, None),
    ]
    uploads += [(9, 10**11, None), (10, 10**12, "a"), (15, 10**12 - 1, "a")]
    rows = []
    for session_id, (day, size, dst_ip) in enumerate(uploads, 5000):
        pairs = {
            "direction": "outbound",
            "ip.src": "10.6.6.6",
            "ip.dst": dst_ip,
            "size": str(size),
        }
        for key, value in {
            **pairs,
            "time": str(NEW_YEAR_EPOCH + day * 86400 + day % 2 * 86399),
        }.items():
            rows.append(
                (
                    first_id + len(rows),
                    first_id + len(rows),
                    session_id,
                    key,
                    value,
                    1,
                    NOW,
                )
            )
    return rows


def _make_meta_fields(rng: random.Random) -> list[tuple]:
    sessions = [_make_session(rng, i) for i in range(700)] + [
        _make_beacon_session(i) for i in range(9)
    ]
    sessions += [_make_scan_session(i) for i in range(25)]
    http_post_pairs = [
        ("direction", "outbound"),
        ("service", "80"),
        ("action", "post"),
        ("extension", "php"),
    ]
    sessions += [
        [*http_post_pairs, ("time", str(timestamp))]
        for timestamp in (
            NEW_YEAR_EPOCH - 1,
            NEW_YEAR_EPOCH,
            NEW_YEAR_EPOCH * 1000,
            10**18,
        )
    ]
    sessions += [
        [("count", None)],
        [("alias.host", f"h{i % 40}.bad.test") for i in range(200)],
    ]
    fields = []
    for index, pairs in enumerate(sessions):
        sensor_id = rng.choice([1, 1, 2, 99])
        for key, value in pairs:
            is_late = rng.random() < 0.04
            arrival_order = index + (rng.uniform(0, 300) if is_late else 0)
            fields.append(
                (
                    arrival_order,
                    index - 3,
                    key,
                    value,
                    rng.choice([sensor_id, 2]) if is_late else sensor_id,
                )
            )
    rows, id1 = [], -500
    for arrival_order, session_id, key, value, sensor_id in sorted(
        fields, key=lambda row: row[0]
    ):
        id1 += rng.choice([1] * 60 + [7, 1 << 18, 500_000_000])
        hours = rng.choice([0, 1, 1, int(arrival_order)])
        micros = rng.choice([0, 1])
        stored_at = datetime(2020, 3, 8, 2) + timedelta(
            hours=hours, microseconds=micros
        )
        row = (
            id1,
            id1 + rng.choice([0, 0, 9]),
            session_id,
            key,
            value,
            sensor_id,
            stored_at,
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    rng.shuffle(rows)
    return rows


def _make_entry(rng: random.Random, field_rows: list[tuple]) -> object:
    id1, id2, session_id, key, value, *_ = rng.choice(field_rows)
    entry = {
        "id1": id1,
        "id2": id2,
        "group": session_id,
        "type": key,
        "value": value,
        "count": rng.choice([1, 2, 1 << 33]),
    }
    if rng.random() < 0.7:
        entry.update(
            group=rng.randrange(3),
            type=rng.choice(["sessionid", "ip.src", "ip_src", "count", ""]),
        )
        entry.update(
            value=rng.choice(
                [0, 1, 2, 3, 4, 5, "1", "a b", None, True, 0.25, 12345678.5, 2.0]
            )
        )
        entry.update(id1=rng.choice([id1, rng.randrange(10**12, 10**12 + 50)]))
    if rng.random() < 0.1:
        del entry[rng.choice(sorted(entry))]
    if rng.random() < 0.04:
        entry[rng.choice(["id1", "id2", "group", "type", "count"])] = rng.choice(
            ["7", 7.5, 7.0, True, None, [7], 7]
        )
    return rng.choice([3, None, "text", [entry]]) if rng.random() < 0.02 else entry


def _make_response(
    rng: random.Random, field_rows: list[tuple]
) -> tuple[int | None, str | None]:
    def make_envelope() -> dict:
        if rng.random() < 0.2:
            return rng.choice(
                [
                    {},
                    {"flags": "x"},
                    {"results": None},
                    {"results": 3},
                    {"results": {"fields": {}}},
                ]
            )
        return {
            "flags": 1,
            "results": {
                "fields": [
                    _make_entry(rng, field_rows) for _ in range(rng.randrange(14))
                ]
            },
        }

    payload = (
        make_envelope()
        if rng.random() < 0.3
        else [make_envelope() for _ in range(rng.randrange(4))]
    )
    body = json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed_bodies = [
        None,
        "",
        "null",
        "7",
        '"text"',
        "[null]",
        "[{}, 3]",
        "[[]]",
        "{'flags': 1}",
        "<html>",
        body[:-1],
        body + "x",
    ]
    return rng.choice([200] * 12 + [None, 500]), (
        rng.choice(malformed_bodies) if rng.random() < 0.2 else f" {body}\n"
    )


def _make_json_line(rng: random.Random, field_rows: list[tuple]) -> str | None:
    line = json.dumps(_make_entry(rng, field_rows))
    return (
        rng.choice([None, "", "--", line[:-1], line + line])
        if rng.random() < 0.1
        else line
    )


def _make_hunt(rng: random.Random, hunt_id: int) -> tuple:
    predicates = [
        ("action", "login", None, None),
        ("direction", "outbound", None, None),
        ("service", None, 80, 80),
        ("service", "0080", 1, None),
        ("size", None, None, 80),
        ("size", None, 80, None),
        ("time", None, DST_GAP_EPOCH, DST_GAP_EPOCH + 60),
        ("alias.host", None, None, None),
        ("user.src", "", None, None),
        ("absent.key", None, None, None),
    ]
    conditions = [
        (rng.randrange(2), *rng.choice(predicates)) for _ in range(rng.randrange(1, 5))
    ]
    if rng.random() < 0.2:
        conditions = rng.choice(
            [
                None,
                [],
                [None],
                [*conditions, (None, *predicates[0])],
                [(0, None, "x", None, None)],
            ]
        )
    keys = rng.choice(
        [
            None,
            [],
            [None],
            ["ip.src", "ip.src", None],
            ["user.src", "absent.key"],
            ["alias.host", "count"],
        ]
    )
    kind = rng.choice(["sessions", "values"] * 6 + [None, "timeline"])
    return (
        hunt_id,
        None,
        kind,
        keys,
        rng.choice([None, None, 0, -1, 3, 3, 2**31 - 1]),
        conditions,
    )


def _make_watchlist(rng: random.Random) -> list[tuple]:
    indicators = [
        ("domain", "alias.host", domain)
        for domain in (
            "bad.test",
            " BAD.test",
            "up.bad.test",
            "test",
            ".test",
            "",
            None,
        )
    ]
    indicators += [
        ("value", "user.src", user) for user in ("ann", "ANN ", "жук", "", None)
    ] + [(None, None, "x")]
    networks = (
        "10.0.0.0/30",
        "10.0.0.3/30",
        "10.0.0.1/32",
        "1.2.3.4/0",
        "010.0.0.0/08",
        "10.0.0.0/33",
        "10.0.0/8",
        None,
    )
    indicators += [
        ("network", key, cidr) for key in ("ip.src", "ip.dst") for cidr in networks
    ]
    boundary_time = datetime(2020, 3, 8, 3)
    validity_periods = [
        (None, None, "open"),
        (boundary_time, None, "new"),
        (None, boundary_time, None),
    ]
    return [
        (indicator_id, *indicator, *rng.choice(validity_periods))
        for indicator_id, indicator in enumerate(indicators)
    ]


def _make_query_responses(rng: random.Random, field_rows: list[tuple]) -> list[tuple]:
    queries = [None, "", "select *"] + ["select sessionid where x"] * 3
    requests = [
        (i, rng.choice(VERBS), URL, rng.choice(queries), rng.choice(LIMITS))
        for i in range(150)
    ]
    return [
        (*request, *_make_response(rng, field_rows), NOW, None) for request in requests
    ]


def _make_lookup_responses(rng: random.Random, field_rows: list[tuple]) -> list[tuple]:
    format_query = "select * where sessionid={}".format
    attempts = [
        (rng.choice(VERBS), URL, format_query(i % 4), *_make_response(rng, field_rows))
        for i in range(100)
    ]
    attempts += [("get", URL, format_query(4), 500, "{}"), ("get", URL, "", 200, "{}")]
    return [(i, *attempt, NOW, 5) for i, attempt in enumerate(attempts)]


def _make_value_responses(rng: random.Random, field_rows: list[tuple]) -> list[tuple]:
    requests = [
        (i, i % 5, rng.randrange(9), rng.choice([None, ["a", None]]))
        for i in range(100)
    ]
    filters = [None, "", *["service=80"] * 5]
    return [
        (
            *request,
            filters[request[0] % 7],
            rng.choice(LIMITS),
            *_make_response(rng, field_rows),
            NOW,
        )
        for request in requests
    ]


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return the generated rows, keyed by table name."""
    rng = random.Random(seed)
    field_rows = _make_meta_fields(rng)
    return {
        "meta_fields": field_rows
        + _make_upload_rows(max(row[1] for row in field_rows) + 1),
        "query_responses": _make_query_responses(rng, field_rows[:60]),
        "lookup_responses": _make_lookup_responses(rng, field_rows[:60]),
        "value_responses": _make_value_responses(rng, field_rows[:60]),
        "field_lines": [
            (i, f"part-{i % 2}.jsonl", _make_json_line(rng, field_rows))
            for i in range(900)
        ],
        "case_sessions": [
            (rng.randrange(3), rng.choice([None, 9999, *range(-3, 9)]), NOW)
            for _ in range(40)
        ],
        "session_verdicts": [
            (i, rng.randrange(800), rng.choice([0, 1, None]), NOW) for i in range(300)
        ],
        "sensors": [
            (1, "one", "packet", "north"),
            (2, "two", "log", None),
            (3, "silent", "log", "north"),
        ],
        "saved_hunts": [_make_hunt(rng, hunt_id) for hunt_id in range(70)],
        "watchlist": _make_watchlist(rng),
    }


def write_part(folder: Path, table: str, rows: list[tuple], part: int = 0) -> None:
    """Write one Parquet part file for a table in the data directory."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    columns = [
        pa.array([row[index] for row in rows], field.type)
        for index, field in enumerate(schema)
    ]
    (folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns, schema=schema),
        folder / f"{table}.parquet" / f"part-{part}.parquet",
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]], parts: int = 1) -> str:
    """Write all tables to the data directory and return its path. Tables not provided are written empty."""
    for table in SCHEMAS:
        for part in range(parts):
            write_part(folder, table, tables.get(table, [])[part::parts], part)
    return str(folder)
