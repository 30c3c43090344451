"""Transports: callables that send one request to the destination and return its response."""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any


@dataclass(frozen=True)
class Request:
    """A single request attempt. ``context`` holds the other columns of the request's row."""

    method: str
    path: str
    body: str | None
    attempt: int = 1
    context: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Response:
    status: int
    body: str | None = None
    retry_after: int | None = None


# A transport runs on the executors, so it must be picklable. It raises if it receives no response.
Transport = Callable[[Request], Response]


@dataclass(frozen=True)
class HttpTransport:
    """Calls a JSON API with one endpoint per object type directly under ``base_url``."""

    base_url: str
    token: str | None = field(default=None, repr=False)
    timeout: float = 30

    def __call__(self, request: Request) -> Response:
        http_request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{request.path}",
            data=None if request.body is None else request.body.encode(),
            headers={"Content-Type": "application/json"},
            method=request.method,
        )
        if self.token:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {self.token}"
            )
        try:
            http_response = urllib.request.urlopen(http_request, timeout=self.timeout)
        except urllib.error.HTTPError as http_error:
            http_response = http_error
        with http_response:
            retry_after = http_response.headers.get("Retry-After", "").strip()
            body = http_response.read().decode(errors="replace")
            return Response(
                http_response.status,
                body,
                int(retry_after) if retry_after.isdecimal() else None,
            )


def accept_all(request: Request) -> Response:
    """Return 200 without sending anything. Use with a virtual clock to dry-run a schedule."""
    return Response(200, "{}")


def play_back(request: Request) -> Response:
    """Replay the response from the request's ``recorded`` column, to test a retry policy on past traffic."""
    for recorded in request.context["recorded"] or ():
        if (
            recorded["attempt"] == request.attempt
            and recorded["http_status"] is not None
        ):
            return Response(
                recorded["http_status"], retry_after=recorded["retry_after"]
            )
    raise TimeoutError("no reply was recorded")
