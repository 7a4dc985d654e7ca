"""Session filters shared by multiple jobs."""

from __future__ import annotations

from fieldfold.functions.predicates import (
    SessionFilter,
    equals,
    equals_number,
    exists,
    number_between,
)
from fieldfold.functions.times import parse_epoch_seconds

WATCHED_HOST = "testhost1"


def inbound_posts(ignore_case: bool = False) -> SessionFilter:
    """Match inbound port-80 POSTs to PHP pages, a typical pattern of web shell traffic."""
    return (
        equals("direction", "inbound", ignore_case)
        & equals_number("service", 80)
        & equals("action", "POST", ignore_case)
        & equals("extension", "php", ignore_case)
    )


def outbound_posts(since: str = "2020-jan-01 00:00:00") -> SessionFilter:
    """Match outbound port-80 POSTs to PHP pages, a typical pattern of malware beaconing.

    The time is compared as a raw number, so sessions from sensors that report milliseconds are not dropped.
    """
    return (
        equals("direction", "outbound")
        & equals_number("service", 80)
        & equals("action", "post")
        & equals("extension", "php")
        & number_between("time", low=parse_epoch_seconds(since))
    )


def endpoint_actions() -> SessionFilter:
    """Match endpoint events that have an action."""
    return equals("device.type", "endpoint") & exists("action")


def process_creations() -> SessionFilter:
    """Match process creation events."""
    return equals("action", "createprocess")


def on_host(host: str = WATCHED_HOST) -> SessionFilter:
    """Match sessions with an ``alias.host`` equal to ``host``."""
    return equals("alias.host", host)
