"""Spark jobs for threat hunting in network, endpoint and log session metadata."""

from fieldfold.functions.aggregates import all_values, first_value, last_value
from fieldfold.functions.predicates import (
    SessionFilter,
    any_value,
    contains,
    equals,
    equals_number,
    exists,
    number_between,
    time_between,
)
from fieldfold.operators.counts import commonest, count_values
from fieldfold.operators.folding import fold_sessions
from fieldfold.operators.selection import (
    hydrate,
    matching_sessions,
    query_sessions,
    select_fields,
)
from fieldfold.plans.exports import (
    export_full_sessions,
    export_pages,
    export_sessions,
    export_value_counts,
    export_wide_tables,
)
from fieldfold.plans.json_folders import load_json_folder
from fieldfold.plans.live import RemoteDatabase, RemoteError
from fieldfold.session import build_session
from fieldfold.sources.endpoint import Endpoint
from fieldfold.sources.tables import read_fields, read_table
from fieldfold.sources.transport import HttpTransport, SavedAnswers

__all__ = [
    "Endpoint",
    "HttpTransport",
    "RemoteDatabase",
    "RemoteError",
    "SavedAnswers",
    "SessionFilter",
    "all_values",
    "any_value",
    "build_session",
    "commonest",
    "contains",
    "count_values",
    "equals",
    "equals_number",
    "exists",
    "export_full_sessions",
    "export_pages",
    "export_sessions",
    "export_value_counts",
    "export_wide_tables",
    "first_value",
    "fold_sessions",
    "hydrate",
    "last_value",
    "load_json_folder",
    "matching_sessions",
    "number_between",
    "query_sessions",
    "read_fields",
    "read_table",
    "select_fields",
    "time_between",
]
