"""Connection and authentication settings for the remote database."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.fieldfold.endpoint."


@dataclass(frozen=True)
class Endpoint:
    """Connection settings. Credentials are referenced by environment variable name and never stored here.

    Each executor reads the username and password from its own environment, so neither appears in a row,
    a query plan or an event log.
    """

    host: str = "metadb.example"
    port: int = 8443
    path: str = "api"
    tls: bool = True
    ca_file: str | None = None
    timeout_seconds: float = 60.0
    user_variable: str = "FIELDFOLD_USER"
    password_variable: str = "FIELDFOLD_PASSWORD"

    def __post_init__(self) -> None:
        if not self.host or any(char in self.host for char in "/@?# "):
            raise ValueError("the endpoint's host must be a bare name or address")
        if not 0 < self.port < 65536:
            raise ValueError(f"{self.port} is not a port")

    @classmethod
    def from_session(cls, spark: SparkSession) -> Endpoint:
        """Read ``spark.fieldfold.endpoint.host``, ``.port`` and so on; unset ones keep their defaults."""
        parsers = {"port": int, "timeout_seconds": float, "tls": _parse_bool}
        settings = {
            name: spark.conf.get(SETTING_PREFIX + name, None)
            for name in cls.__dataclass_fields__
        }
        return cls(
            **{
                name: parsers.get(name, str)(text)
                for name, text in settings.items()
                if text is not None
            }
        )

    @property
    def resource(self) -> str:
        """The HTTP request path, with a leading slash."""
        return "/" + self.path.lstrip("/")

    @property
    def url(self) -> str:
        """The full endpoint URL, as used in request tables."""
        host = f"[{self.host}]" if ":" in self.host else self.host
        return f"{'https' if self.tls else 'http'}://{host}:{self.port}{self.resource}"

    def sign_in_headers(self) -> dict[str, str]:
        """Return the HTTP Basic auth header, or an empty dict if no user is set in this process's environment."""
        user = os.environ.get(self.user_variable)
        if user is None:
            return {}
        credentials = f"{user}:{os.environ.get(self.password_variable, '')}"
        return {
            "Authorization": "Basic " + base64.b64encode(credentials.encode()).decode()
        }


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text!r}")
    return text.lower() == "true"
