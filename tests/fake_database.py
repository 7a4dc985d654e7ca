"""A fake HTTP connection for testing the transport without network access."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import parse_qs, urlsplit

from fieldfold.sources.endpoint import Endpoint

# Synthetic (session id, key, value) records. Record n spans meta ids 10n + 1 to 10n + 9.
RECORDS = [
    (session_id, key, value)
    for session_id in range(6)
    for key, value in (
        ("sessionid", session_id),
        ("alias.host", f"a{session_id}"),
        ("alias.host", f"b{session_id}"),
    )
]
ENTRIES = [
    {
        "id1": 10 * index + 1,
        "id2": 10 * index + 9,
        "group": session_id,
        "type": key,
        "value": value,
    }
    for index, (session_id, key, value) in enumerate(RECORDS)
]

# Meta id ranges returned for edge-case queries: records much longer than a shard, and nested records.
SPANS = {
    "long": [
        (1, 4),
        (5, 5004),
        (5005, 5005),
        (5010, 900_000),
        (900_001, 900_002),
        (900_005, 3_000_000),
    ],
    "nested": [(1, 9), (2, 3), (20, 800_000), (3000, 3001), (9000, 9001)],
}


@dataclass
class FakeConnection:
    """Serve responses from ``ENTRIES`` and log each request to a file in ``log``. Fetching session 5 always fails."""

    log: Path
    endpoint: Endpoint
    calls: int = 0

    def request(self, method: str, url: str, headers: dict[str, str]) -> None:
        parsed_url = urlsplit(url)
        self.arguments = parse_qs(parsed_url.query, keep_blank_values=True)
        self.calls += 1
        log_entry = {
            "method": method,
            "path": parsed_url.path,
            "arguments": self.arguments,
            "headers": headers,
        }
        (self.log / uuid.uuid4().hex).write_text(json.dumps(log_entry))

    def getresponse(self) -> SimpleNamespace:
        query = self.arguments.get("query", [""])[0]
        if query == "hang up" or (
            query == "hang up at the end" and self.arguments["id2"] == ["0"]
        ):
            raise ConnectionResetError("gone")
        if query.endswith("sessionid=5") or (
            query == "busy at first" and self.calls == 1
        ):
            return SimpleNamespace(
                status=503 if query == "busy at first" else 500, read=lambda: b"sorry"
            )
        body = json.dumps([{"flags": 0}, {"results": {"fields": self._fields(query)}}])
        return SimpleNamespace(status=200, read=body.encode)

    def _fields(self, query: str) -> list[dict]:
        if self.arguments["msg"] == ["values"]:
            keys = self.arguments["fieldName"]
            return [
                {"type": key, "value": number, "count": number}
                for key in keys
                for number in range(9)
            ]
        min_id, max_id = (int(self.arguments[name][0]) for name in ("id1", "id2"))
        entries = [
            {**ENTRIES[0], "id1": id1, "id2": id2} for id1, id2 in SPANS.get(query, [])
        ] or ENTRIES
        in_range = [
            entry
            for entry in entries
            if entry["id1"] >= min_id and (max_id == 0 or entry["id2"] <= max_id)
        ]
        if query.startswith("select sessionid"):
            return [entry for entry in in_range if entry["type"] == "sessionid"] * 2
        return [
            entry
            for entry in in_range
            if "sessionid=" not in query or query.endswith(f"={entry['group']}")
        ]

    def close(self) -> None:
        pass


def read_logged_requests(log_dir: Path) -> list[dict]:
    """Return the requests logged in ``log_dir``."""
    return [json.loads(log_file.read_text()) for log_file in log_dir.iterdir()]
