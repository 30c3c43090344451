"""A stub transport that simulates a minimal CRM API without network access and logs every request."""

import json
import time
import uuid
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import parse_qs, unquote, urlsplit

from ferryline.delivery.api import ApiDestination
from ferryline.delivery.policies import RateLimit, VirtualClock
from ferryline.delivery.sender import RequestSender
from ferryline.delivery.transports import Response


@dataclass
class StubCrm:
    """Serves ``records`` by ID. Requests containing a ``faults`` key return its status code, or raise if it is None."""

    log: Path
    records: dict = field(default_factory=dict)
    faults: dict = field(default_factory=dict)

    def destination(self):
        return ApiDestination(
            RequestSender(self, RateLimit(workers=2), clock=VirtualClock)
        )

    def requests(self, method=None):
        """Return the ``(path, body)`` of each logged request, oldest first, optionally filtered by HTTP method."""
        calls = [
            json.loads(path.read_text()) for path in sorted(self.log.glob("*.call"))
        ]
        return [
            (path, body)
            for call_method, path, body in calls
            if method in (None, call_method)
        ]

    def __call__(self, request):
        body = json.loads(request.body or "null")
        log_file = self.log / f"{time.time_ns()}-{uuid.uuid4()}.call"
        log_file.write_text(json.dumps([request.method, request.path, body]))
        for substring, status in self.faults.items():
            if substring in f"{request.method} {request.path} {request.body}":
                if status is None:
                    raise ConnectionError("connection reset")
                return Response(status, '{"message": "no"}')

        url = urlsplit(request.path)
        last_segment = unquote(url.path.split("/")[-1])
        if request.method == "POST":
            return (
                self._search(body)
                if last_segment == "search"
                else self._update_batch(body)
            )
        if last_segment not in self.records:
            return Response(404, "{}")
        property_names = parse_qs(url.query).get("properties", [""])[0].split(",")
        return Response(200, json.dumps(self._view(last_segment, property_names)))

    def _view(self, record_id, property_names):
        return {
            "id": record_id,
            "properties": {
                name: self.records[record_id].get(name) for name in property_names
            },
        }

    def _search(self, body):
        (condition,) = body["filterGroups"][0]["filters"]
        hits = [
            self._view(record_id, body["properties"])
            for record_id, properties in self.records.items()
            if properties.get(condition["propertyName"]) in condition["values"]
        ]
        start = int(body.get("after", 0))
        end = start + body["limit"]
        paging = {"next": {"after": str(end)}} if end < len(hits) else None
        return Response(200, json.dumps({"results": hits[start:end], "paging": paging}))

    def _update_batch(self, body):
        ids = [item["id"] for item in body["inputs"]]
        results = [{"id": record_id} for record_id in ids if record_id in self.records]
        errors = [
            {"id": record_id, "message": "no such record"}
            for record_id in ids
            if record_id not in self.records
        ]
        return Response(
            207 if errors else 200, json.dumps({"results": results, "errors": errors})
        )
