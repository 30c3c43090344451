"""Generates a small export made up mostly of edge cases.

All values are synthetic, and much of the JSON is deliberately malformed. Values are drawn from
short lists to produce key collisions, timestamp ties and exact boundary values.
"""

import json
import random
from datetime import datetime, timedelta

from pyspark.sql.types import StructType

from ferryline.sources import schemas
from tests.support import MAPPINGS, NOW, TICK, minutes_from_now, write_rows

OBJECT_TYPES = ["contacts"] * 6 + ["companies", "deals", "Contacts", ""]
KEYS = ["1", "2", "9", "10", "0", " ", "é", "a@x.example", *map(str, range(20, 50))]
KEY_PROPERTIES = [None, "", "email", "email", "phone"]
STATUSES = (
    ["PENDING"] * 4 + ["FAILED", "SUCCESS", "IN_PROGRESS"] * 2 + ["pending", "FAILED "]
)
JSON_VALUES = [
    "1200",
    "12e2",
    '"1200"',
    "0",
    "-0.5",
    "false",
    '"false"',
    '""',
    "null",
    json.dumps("é\n"),
    "[]",
]
NESTED_JSON_VALUES = ['{"b": [1, "é"], "a": null}', r'"{\"a\":null,\"b\":[1,\"é\"]}"']
NON_OBJECT_JSON = [
    "",
    "null",
    "17",
    '[{"src_mail": 1}]',
    '{"src_mail": "cut',
    r'"{\"src_mail\":1}"',
]
INVOICE_IDS = ["", "JOB-007", "7", *(f"JOB-{number}" for number in range(1, 200))]
INVOICE_STATUSES = ["QO", "WO", "WO", "IN"] * 3 + ["HD", "wo", ""]
HTTP_STATUSES = [200, 200, 207, 207, 204, 400, 429, 429, 500, 503, None]
ERRORS = [
    None,
    "",
    'no record "12" in 3 tries',
    'no record "ab" in 45 tries',
    'odd " 7',
    "🧩" * 1030,
]
TIMESTAMPS = [
    base + offset
    for base in (
        minutes_from_now(-10),
        minutes_from_now(-9),
        minutes_from_now(-5),
        NOW,
        minutes_from_now(5),
        NOW - timedelta(days=28),
    )
    for offset in (-TICK, timedelta(0), TICK)
]
LOCK_EXPIRY_TIMES = [None] * 5 + [
    NOW,
    NOW + TICK,
    minutes_from_now(10),
    minutes_from_now(20),
    minutes_from_now(55),
    minutes_from_now(999),
]
ORDER_DATES = [
    None,
    datetime(1999, 5, 1),
    datetime(2001, 1, 1) - TICK,
    datetime(2001, 1, 1),
    datetime(2001, 6, 1),
]

CUSTOMERS = schemas.TableSpec(
    "customer", StructType().add("c_custkey", "long").add("c_name", "string")
)
ORDERS = schemas.TableSpec(
    "orders",
    StructType()
    .add("o_orderkey", "long")
    .add("o_custkey", "long")
    .add("o_orderstatus", "string")
    .add("o_totalprice", "double")
    .add("o_orderdate", "timestamp_ntz")
    .add("o_orderpriority", "string"),
)


class _EdgeCaseGenerator(random.Random):
    def maybe(self, values):
        return self.choice([None, ""]) if self.random() < 0.3 else self.choice(values)

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def bag(self, property_names):
        if self.random() < 0.1:
            return self.choice(NON_OBJECT_JSON)
        selected = self.sample(property_names, self.randint(0, len(property_names)))
        return (
            "{"
            + ", ".join(
                f'"{name}": {self.choice(JSON_VALUES + NESTED_JSON_VALUES)}'
                for name in selected
            )
            + "}"
        )

    def with_provenance(self, json_text):
        if not json_text.endswith("}") or json_text == "{}":
            return json_text
        names = self.sample(["src_origin", "src_rev"], self.randint(0, 2))
        return (
            json_text[:-1]
            + "".join(
                f', "{name}": {self.choice(JSON_VALUES + NESTED_JSON_VALUES)}'
                for name in names
            )
            + "}"
        )

    def order(self, number):
        return {
            "o_orderkey": number,
            "o_custkey": self.choice([None, *range(90)]),
            "o_orderstatus": self.choice(["F"] * 6 + ["f", "O", None]),
            "o_totalprice": self.choice([None, 0.0, 0.1, 0.2, -0.3, 1234.56]),
            "o_orderdate": self.choice(ORDER_DATES),
            "o_orderpriority": self.maybe(["high", "low"]),
        }

    def change(self, number):
        return {
            "row_id": f"r{number}",
            "object_type": self.choice(OBJECT_TYPES),
            "target_id": self.maybe(KEYS),
            "business_key": self.maybe(KEYS),
            "business_key_property": self.choice(KEY_PROPERTIES),
            "properties": _EdgeCaseGenerator(number).with_provenance(
                self.bag(
                    ["src_mail", "src_spend", "src_tags", "src_site", "SRC_MAIL", "a.b"]
                )
            ),
            "last_changed_at": self.choice(TIMESTAMPS),
            "sync_attempted_at": self.choice([None, *TIMESTAMPS]),
            "sync_succeeded_at": self.choice([None, None, *TIMESTAMPS]),
            "sync_status": self.choice(STATUSES),
            "sync_error": self.choice(ERRORS),
            "retry_count": self.choice([2, 3, 3, 4, 4, 5, 6]),
        }

    def arrival(self, number):
        row = self.change(self.randint(480, 600))
        row[self.choice([*row, *["sync_status", "retry_count"] * 8])] = None
        return {
            **row,
            "arrival_id": number * 37 % 1000,
            "received_at": self.choice(TIMESTAMPS[6:15]),
        }

    def record(self, object_type, target_id):
        return {
            "object_type": object_type,
            "target_id": target_id,
            "business_key": self.maybe(KEYS[:14]),
            "business_key_property": self.choice(KEY_PROPERTIES),
            "job_key": self.choice(
                [None, "", "TBD", "job 7", "JOB–3", "007", *INVOICE_IDS[:45]]
            ),
            "pipeline": self.choice(
                ["sales", "sales", "service", "unlisted", "", None]
            ),
            "dealstage": self.choice(["won", "closed", "open", None]),
            "status_code": self.choice(
                ["Install Completed", "install completed", "", None]
            ),
            "properties": self.maybe(
                [self.bag(["email", "spend", "tags", "website", "owner"])]
            ),
            "locked_until": self.choice(LOCK_EXPIRY_TIMES),
        }

    def sighting(self, invoice_id):
        return {
            "id": invoice_id,
            "status": self.choice([None, *INVOICE_STATUSES]),
            "polled_at": minutes_from_now(5 * self.randint(-1, 12)),
        }

    def state(self, invoice_id):
        return {
            "id": invoice_id,
            "last_known_status": self.choice(["QO", "WO"] * 4 + ["IN", ""]),
            "first_seen_at": self.choice([None, *TIMESTAMPS]),
            "last_updated_at": self.choice([None, *TIMESTAMPS]),
            "target_id": self.choice([self.maybe(KEYS), None]),
            "last_sync_status": self.choice([None, "SUCCESS", "FAILED"]),
            "last_sync_error": self.choice(ERRORS),
            "audit_note": self.maybe(["earlier note"]),
        }

    def batch(self, number):
        inputs = [
            {"row_id": f"r{self.randint(0, 520)}", "target_key": self.choice(KEYS[:7])}
            for _ in range(self.randint(1, 14))
        ]
        sent_at = self.choice([minutes_from_now(-9), minutes_from_now(-10)])
        return {
            "batch_id": number,
            "object_type": "contacts",
            "sent_at": sent_at,
            "inputs": inputs,
        }

    def entry(self):
        ids = [None, "", 1, 10, *KEYS[:9]]
        context = self.choice(
            [None, {}, {"id": None}, {"id": []}, {"id": self.sample(ids, 2)}]
        )
        fields = {
            "id": self.choice(ids),
            "message": self.choice(ERRORS),
            "context": context,
        }
        return dict(self.sample(sorted(fields.items()), self.randint(1, 3)))

    def reply(self, batch_id, attempt):
        body = {
            name: self.choice([None, [], *[[self.entry() for _ in range(6)]] * 4])
            for name in self.sample(["results", "errors", "other"], self.randint(1, 3))
        }
        return {
            "batch_id": batch_id,
            "attempt": attempt,
            "called_at": self.choice(TIMESTAMPS[:12]),
            "http_status": self.choice(HTTP_STATUSES),
            "retry_after": self.choice([None, 0, 15]),
            "body": (
                json.dumps(body)
                if self.random() < 0.85
                else self.choice([None, *NON_OBJECT_JSON])
            ),
            "error": self.choice(ERRORS),
        }

    def deal_reply(self, number):
        return {
            "call_id": number,
            "entity_id": self.choice(INVOICE_IDS),
            "transition": self.choice(["QO_TO_WO", "WO_TO_IN", "XX_TO_YY"]),
            "target_id": self.choice(["", *KEYS]),
            "called_at": self.choice(TIMESTAMPS[:6]),
            "http_status": self.choice(HTTP_STATUSES),
            "error": self.choice(ERRORS),
        }


def generate_edge_case_tables(seed):
    """Return a ``(TableSpec, rows)`` pair for each table in the export."""
    gen = _EdgeCaseGenerator(seed)
    dead_letters = [
        {**gen.change(number), "dlq_inserted_at": inserted_at}
        for number in range(440, 560)
        for inserted_at in gen.sample(TIMESTAMPS, gen.randint(1, 2))
    ]
    records = [
        gen.record(object_type, key)
        for object_type in ("contacts", "companies", "deals")
        for key in gen.sample(KEYS, 32)
    ]
    replies = [
        gen.reply(batch_id, attempt)
        for batch_id in range(5, 85)
        for attempt in range(1, gen.randint(1, 6))
        if gen.random() < 0.9
    ]
    snapshot = [
        gen.sighting(invoice_id)
        for invoice_id in [None, *INVOICE_IDS[:190], *INVOICE_IDS[::9]]
    ]
    won_stages = {"sales": "won", "service": "closed"}
    return [
        (schemas.QUEUE, gen.with_copies([gen.change(number) for number in range(500)])),
        (schemas.FEED, [gen.arrival(number) for number in range(200)]),
        (schemas.DEAD_LETTERS, gen.with_copies(dead_letters)),
        (
            schemas.MAPPINGS,
            [
                dict(zip(schemas.MAPPINGS.schema.names, entry))
                for entry in MAPPINGS.entries
            ],
        ),
        (
            schemas.WON_STAGES,
            [
                {"pipeline": pipeline, "won_stage": stage}
                for pipeline, stage in won_stages.items()
            ],
        ),
        (schemas.RECORDS, records),
        (schemas.SNAPSHOT, gen.with_copies(snapshot)),
        (
            schemas.STATE,
            gen.with_copies(
                [gen.state(invoice_id) for invoice_id in gen.sample(INVOICE_IDS, 180)]
            ),
        ),
        (
            schemas.POLLS,
            gen.with_copies(
                [gen.sighting(invoice_id) for invoice_id in [None, *INVOICE_IDS] * 7]
            ),
        ),
        (schemas.SENT_BATCHES, [gen.batch(number) for number in range(80)]),
        (schemas.BATCH_REPLIES, gen.with_copies(replies)),
        (schemas.DEAL_REPLIES, [gen.deal_reply(number) for number in range(800)]),
        (
            CUSTOMERS,
            [
                {"c_custkey": number, "c_name": gen.maybe(["12", "é"])}
                for number in range(10, 100)
            ],
        ),
        (ORDERS, [gen.order(number) for number in range(350)]),
    ]


def write_edge_case_export(output_dir, seed=1, empty=False):
    for spec, rows in generate_edge_case_tables(seed):
        write_rows(f"{output_dir}/{spec.name}.parquet", spec, [] if empty else rows)
    return str(output_dir)
