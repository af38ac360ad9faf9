"""Generate small tables covering the edge cases their schemas allow.

All data is synthetic, including the deliberately malformed JSON. Values are drawn from small
pools, so ties, duplicates, nulls and key skew occur throughout.
"""

from __future__ import annotations

import copy
import json
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from homestage.model.tables import TABLES

FEEDS = (
    ["list-for-sale"] * 4 + ["list-sold"] * 3 + ["list-for-rent"] * 2 + ["odd_feed-ü/1"]
)
BATCH_DATES = [
    date(2024, 1, 1) + timedelta(days)
    for days in (0, 1, 7, 30, 31, 32, 44, 45, 60, 61, 62, 90)
]
PAGE_DATES = [date(2024, 4, day) for day in (1, 2, 5)]

TEXTS = [
    "a",
    "a",
    "A",
    "a ",
    "",
    " ",
    "é",
    "e\u0301",
    "\uff21",
    "😀",
    'q"\\',
    "x\ny",
    "null",
    "[1]",
    "a-b",
]
VALID_TIMESTAMPS = [
    "2023-12-31T02:00:00Z",
    "2024-01-01T02:00:00Z",
    "2024-01-01T02:00:00.000001",
    "2024-01-30",
    " 2024-02-10T23:30:00-05:00 ",
    "2024-02-11 01:00:00+18:00",
    "2024-02-29T12:00:00.123456789Z",
    "2024-03-10T02:30:00",
    "2024-03-30T00:00:00-00:30",
    "2024-04-02T00:00:00Z",
    "2024-04-02T02:00:00Z",
    "2024-04-04T12:00:00Z",
    "2024-04-04T12:00:01+05:30",
    "1970-01-01T00:00:00Z",
    "1582-10-10",
    "0001-01-01",
]
INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "2024",
    "2024-2-3",
    "2023-02-29",
    "0000-01-01",
    "2024-02-03Z",
    "2024-02-03T08:15",
    "2024-02-03T24:00:00",
    "2024-02-03T08:15:60",
    "2024-02-03T08:15:00.",
    "2024-02-03T08:15:00+18:01",
    "2024-02-03T08:15:00 UTC",
    "2024-02-03\n",
    "２０２４-02-03",
]
SALE_JSON_VALUES = [
    *(
        json.dumps({"date": f"{year}-06-01", "price": price})
        for year in (2001, 2005, 2010)
        for price in (90, 140)
    ),
    '{"date":"2010-12-31","price":150}',
    '{"price":"withheld","date":"2011-01-01"}',
    '{"date":"2012-01-01","price":"7"}',
    '{"date":"2013-01-01","price":7.5}',
    '{"date":"2014-01-01","price":9223372036854775808}',
    ' {"date":"2015-01-01","price":0} ',
    '{"date":"2016-02-30","price":1}',
    '{"date":"2016-02-03T00:00:00","price":1}',
    '{"date":"2017-01-01","price":1} and more',
    '[{"date":"2018-01-01","price":1}]',
    '{"date":"2019-01-01","price":1',
    "no record",
]
TAX_JSON_VALUES = [
    *(
        f'{{"year":{year},"tax":3}}'
        for year in (0, 1, 2023, 9999, 10000, 2**40, '"2020"', 2019.5)
    ),
    '{"tax":[1],"year":2022}',
    '{"year":2023}',
    "exempt",
]
COORDINATES = [
    (40.0, -100.0),
    (40.0, -100.0),
    (40.001, -100.001),
    (40.0179, -100.0),
    (40.0181, -100.0),
    (10.0, 179.999),
    (10.0, -179.999),
    (89.999, 0.0),
    (89.999, 170.0),
    (0.0, 0.0),
    (0.0, 0.001),
    (-100.0, 40.0),
    (None, 1.0),
]
MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    "<html>down</html>",
    '{"properties":null}',
    '{"properties":""}',
    '{"properties":{"count":0},"b":1,"a":2,"b":3}',
    '{"Properties":[{}]}',
    '{"properties":[{"last_update":"2024-04-05"},{"pri',
    '{"properties":[{"last_update":"2024-04-05"}]} trailing',
    '{"properties":[{"last_update":"2024-04-05"}]},{"properties":[]}',
    '[{"last_update":"2024-04-05"}]]',
    "{'properties':[]}",
    '{"properties":[{"last_update":"2024-04-05"}]},null]} <html>',
    '{"meta":{"matching_rows":"9"},"properties":[1,"1",true,"true",null,"null",[{}],"[]","{}","\\u007b}",""]}',
]
# Handwritten elements that a JSON serializer won't emit: duplicate keys and alternative encodings of equal values.
RAW_JSON_ELEMENTS = [
    '{"last_update":"2024-04-06","property_id":"first","property_id":"second"}',
    '{"last_update":"2024-04-06","extra":[{"k":1,"k":"2"}]}',
    '{"last_update":"2024-04-06","n":[10000000,0.0001,100,0]}',
    '{"n":[1e7,1E-4,100.0,-0.0],"last_update":"2024-04-06"}',
    '{"last_update":"2024-04-06","\\uff21":1,"\\ud83d\\ude00":{"\\uffff0":"1e5,","😀":2}}',
    '{"last_update":"2024-04-06","n":[9007199254740993.5,1e400],"cut":"\\ud83d"}',
    '{"last_update":"2024-04-06","n":[9007199254740993.50,10E399],"cut":"\\uD83D"}',
    '{"last_update":"2024-04-06","n":[9007199254740993.5,2e400],"cut":"\\ud83d"}',
    '{"last_update":"2024-04-06","n":[9007199254740993.5,1e400],"cut":"\\ud83e"}',
    '{"last_update":"2024-04-06","fingerprint":"stale","agents":[{"id":"f"}]}',
    '{"last_update":"2024-04-06","energy":{"grade":"B","solar":1},"agents":[{"id":"e"}]}',
    '{"last_update":"2024-04-06","baths":2.0,"agents":[{"id":"g"}]}',
    '{"last_update":"2024-04-06","address":{"lat":"NaN"},"agents":[{"id":"h"}]}',
    '"{\\"last_update\\":\\"2024-04-06\\"}"',
    '[{"last_update":"2024-04-06"}]',
    "{}",
    "null",
]
RECORD_OVERRIDES = [
    {"price": "1,250"},
    {"price": 2**63},
    {"beds": "3"},
    {"baths": 2.5},
    {"agents": "none"},
    {"agents": {"id": "x"}},
    {"address": []},
    {"photos": [{"tags": [{"probability": "0.5"}]}]},
    {"lead_forms": {"form": {"show": 1}}},
    {"garage": 2, "property_id": 17},
    {"last_update": 20240406},
    {"energy": {"grade": None, "parts": [[{"kind": "solar"}], 3]}, "a.b": True},
    {"energy": {"grade": "A", "solar": True}},
    {"energy": {"grade": 3, "solar": "true"}, "Energy": {"grade": "B"}},
    {"energy": {"grade": "", "solar": False}},
    {"sold_history": [{"date": "2020-01-01", "price": 5}]},
]


def _make_skewed_ids(prefix: str, count: int) -> list[str]:
    """Return a pool of IDs in which the first ID makes up about a third of the entries."""
    return (
        [f"{prefix}0"] * (count // 2)
        + [f"{prefix}{n}" for n in range(count)]
        + ["", "\uff21", "😀"]
    )


PROPERTY_IDS = _make_skewed_ids("P", 150)
AGENT_IDS = _make_skewed_ids("A", 8)
OFFICE_IDS = _make_skewed_ids("O", 14)
MLS_IDS = _make_skewed_ids("M", 200)[95:]
NEIGHBORHOOD_IDS = ["N1", "N2", "n1", " N1", "null", ""]
ADDRESS_IDS = ["1 Elm St-a-b-1", "1 Elm St-a-a-1", "---", "gone", ""]
PHOTO_LINKS = [f"img/{n}" for n in range(9)]

# Value pools keyed by field path suffix. The longest matching suffix takes precedence.
COLUMN_POOLS = {
    "property_id": PROPERTY_IDS,
    "listing_id": _make_skewed_ids("L", 120),
    "agents.id": AGENT_IDS,
    "agent_id": AGENT_IDS,
    "office.id": OFFICE_IDS,
    "office_id": OFFICE_IDS,
    "mls.id": MLS_IDS,
    "mls_id": MLS_IDS[:30],
    "neighborhoods.id": NEIGHBORHOOD_IDS,
    "neighborhood_id": NEIGHBORHOOD_IDS[:2] + ["null"],
    "staged_addresses.neighborhoods": ["N1", "N2|N1|N2", "null|N9||n1", "", "N1|"],
    "address_id": ADDRESS_IDS,
    "line": [
        "1 Elm St",
        " 1  ELM st",
        "1 Elm St-a",
        "",
        *(f"{n} Oak Rd" for n in range(20)),
    ],
    "city": ["a", "A", "a-a", ""],
    "county": ["a", "b", "a-b"],
    "postal_code": ["1", "1", " "],
    "state_code": ["QA", "qa"],
    "photos.href": PHOTO_LINKS,
    "staged_photos.href": PHOTO_LINKS,
    "label": ["kitchen", "Kitchen", "yard", ""],
    "number": ["555-0100 1"] * 40
    + ["555 0101", "(555)0101", "55501", "", *(f"555-02{n:02}" for n in range(90))],
    "email": [
        " Desk@Firm.example",
        "desk@firm.example",
        *(f"no mail {n % 2}" for n in range(12)),
    ],
    "last_update": VALID_TIMESTAMPS * 4 + INVALID_TIMESTAMPS,
    "list_date": ["2023-12-31T23:00:00-05:00", "2024-01-11", "2024-01-30", "unknown"],
    "price_reduced_date": [None, None, None, "2024-01-30"],
    "price": [
        -1,
        0,
        1,
        12_499,
        12_500,
        *[100_000] * 6,
        250_000,
        800_000,
        800_001,
        2**63 - 1,
    ],
    "prop_status": ["for_sale", "for_sale", "for_rent", "sold", "SOLD"],
    "prop_type": ["condo", "condo", "house"],
    "status": ["Active", "ACTIVE ", "Pending", "Closed", " "],
    "units": ["sqft", "sqft", "sqm", "acres"],
    "building_units": ["sqft", "sqm", "acres"],
    "size": [0, 90, 1200, 2400],
    "building_size": [0, 90, 1200],
    "beds": [0, 2, 2, 3, 99, 3_000_000_000],
    "year_built": [0, 1950, 1990, 2020, 9999],
    "sold_history": SALE_JSON_VALUES,
    "tax_history": TAX_JSON_VALUES,
}
TYPE_POOLS = {
    pa.string(): TEXTS,
    pa.int64(): [0, 1, 2, -(2**63)],
    pa.int32(): [0, 1, 2],
    pa.float64(): [0.0, 0.5, 0.5, 0.9],
    pa.bool_(): [True, False],
}


class _EdgeCaseGenerator:
    def __init__(self, schemas: dict[str, pa.Schema], seed: int):
        self.schemas = schemas
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def value(self, path: str, data_type: pa.DataType):
        if self.random.random() < 0.1:
            return None
        if pa.types.is_struct(data_type):
            return {
                field.name: self.value(f"{path}.{field.name}", field.type)
                for field in data_type
            }
        if pa.types.is_list(data_type):
            return [
                self.value(path, data_type.value_type)
                for _ in range(self.pick([0, 1, 2, 2, 3, 4]))
            ]
        parts = path.split(".")
        pool = COLUMN_POOLS.get(".".join(parts[-2:])) or COLUMN_POOLS.get(parts[-1])
        return self.pick(
            pool
            if pool and data_type != pa.int32()
            else TYPE_POOLS.get(data_type, [None])
        )

    def row(self, table: str) -> dict:
        return {
            field.name: self.value(f"{table}.{field.name}", field.type)
            for field in self.schemas[table]
        }

    def listings(self, count: int) -> list[dict]:
        rows = []
        for record_id in self.random.sample(range(-500, 3_000), count):
            row = self.row("listings")
            if row["address"]:
                row["address"]["lat"], row["address"]["lon"] = self.pick(COORDINATES)
            if rows and self.random.random() < 0.5:
                changed = self.pick(
                    [
                        [],
                        ["rank"],
                        ["last_update", "prop_status"],
                        ["last_update", "price"],
                        ["raw"],
                    ]
                )
                row = {
                    **copy.deepcopy(self.pick(rows)),
                    **{name: row[name] for name in changed},
                }
            metadata = {
                "batch_date": self.pick(BATCH_DATES),
                "feed": self.pick(FEEDS),
                "market": self.pick(TEXTS[:5]),
            }
            rows.append({**row, **metadata, "record_id": record_id})
        return rows

    def body(self, records: list[dict]) -> str:
        def make_element() -> str:
            if self.random.random() < 0.2:
                return self.pick(RAW_JSON_ELEMENTS)
            overrides = (
                self.pick(RECORD_OVERRIDES) if self.random.random() < 0.25 else {}
            )
            members = list({**self.pick(records), **overrides}.items())
            self.random.shuffle(members)
            return json.dumps(
                dict(members),
                ensure_ascii=self.pick([True, False]),
                indent=self.pick([None, 1]),
            )

        array = (
            f"[{', '.join(make_element() for _ in range(self.random.randrange(7)))}]"
        )
        matching_rows = self.pick([-1, 0, 10, 11, 35, None])
        returned_rows = self.pick([2, 2.5, "2"])
        meta = json.dumps(
            {"matching_rows": matching_rows, "returned_rows": returned_rows}
        )
        extra_fields = self.pick(
            ["", ',"note":"[not an array]","count":"3","z":null,"é":1.50']
        )
        return self.pick(
            [
                f"\n{array}",
                *[f'{{"meta":{meta},\r\n"properties":{array}{extra_fields}}}'] * 3,
            ]
        )

    def calls(self) -> tuple[list[dict], list[dict]]:
        metadata_columns = ("record_id", "batch_date", "feed", "market")
        records = [
            {k: v for k, v in row.items() if k not in metadata_columns}
            for row in self.listings(60)
        ]
        malformed_bodies = list(MALFORMED_BODIES)
        requests = []
        responses = []
        response_ids = iter(self.random.sample(range(5_000), 1_000))
        for request_id in range(110):
            batch = {
                "request_id": request_id,
                "batch_date": self.pick(PAGE_DATES),
                "feed": self.pick(FEEDS),
            }
            queued_at = datetime.combine(batch["batch_date"], time(2))
            search = {
                "city": self.pick(["a", "A"]),
                "state_code": "QA",
                "queued_at": queued_at,
            }
            pagination = {
                "page_offset": self.pick([0, 0, 5, 10, 20]),
                "page_limit": self.pick([0, 5, 10]),
            }
            if request_id % 25:
                requests.append({**batch, **search, **pagination})
            for _ in range(self.random.randrange(5)):
                status = self.pick([200, 200, 200, 200, 429, 500, None])
                response = {
                    **batch,
                    "response_id": next(response_ids),
                    "attempt": self.pick([0, 1, 1, 2, 3, 5, 6]),
                    "received_at": queued_at
                    + timedelta(seconds=self.pick([-1, 0, 30, 30, 600, 601])),
                    "elapsed_ms": self.pick([None, *range(20)]),
                    "status": status,
                    "body": (
                        malformed_bodies.pop()
                        if malformed_bodies and status == 200
                        else self.body(records)
                    ),
                }
                responses += [response] * self.pick([1, 1, 1, 3])
        self.random.shuffle(responses)
        return requests, responses

    def refetches(self, requests: list[dict]) -> list[dict]:
        rows = [
            {
                **self.pick(requests),
                "refetch_id": refetch_id,
                "page_offset": self.pick([0, 10, 20]),
                "attempt": self.pick([0, 1, 1, 2, 5, 6]),
                "status": self.pick([200, 200, 500, None]),
                "body": self.pick([self.pick(MALFORMED_BODIES), self.body([{}])]),
            }
            for refetch_id in range(300)
        ]
        return rows + rows[:20]

    def load_runs(self) -> list[dict]:
        batch_dates = [
            day for day in BATCH_DATES + PAGE_DATES for _ in range(self.pick([0, 1, 2]))
        ]
        return [
            {
                "run_id": run_id,
                "batch_date": day,
                "started_at": datetime.combine(day, time(2))
                + timedelta(self.pick([0, 0, 0, -40, 3])),
                "outcome": self.pick(["success", "success", "failed"]),
            }
            for run_id, day in enumerate(batch_dates)
        ]

    def events(self) -> list[dict]:
        timestamps = [
            None,
            *(
                datetime(2024, 1, 15) + timedelta(microseconds=n)
                for n in (-5, -1, 0, 0, 0, 1)
            ),
        ]
        rows = [
            {
                **self.row("events"),
                "event_id": self.pick([1, 2]),
                "ts": self.pick(timestamps),
            }
            for _ in range(400)
        ]
        return rows + rows[:20]

    def staged(
        self, name: str, keys: tuple[str, ...], required: tuple[str, ...]
    ) -> list[dict]:
        non_null_columns = [
            *required,
            *(["address_id"] if name in ("addresses", "properties") else []),
        ]
        rows = [
            self.row(f"staged_{name}")
            for _ in range({"properties": 400, "agents": 8}.get(name, 70))
        ]
        valid_rows = [
            row
            for row in rows
            if all(row[column] is not None for column in non_null_columns)
        ]
        return list(
            {tuple(row[key] for key in keys): row for row in valid_rows}.values()
        )


def write_edge_case_tables(
    reference_dir: Path, output_dir: Path, seed: int = 1
) -> None:
    """Write edge-case tables to ``output_dir`` using the schemas of the tables in ``reference_dir``."""
    schemas = {
        path.stem: pq.read_schema(path) for path in reference_dir.glob("*.parquet")
    }
    generator = _EdgeCaseGenerator(schemas, seed)
    tables = {
        "listings": generator.listings(900),
        **dict(zip(("feed_requests", "feed_responses"), generator.calls())),
        "load_runs": generator.load_runs(),
        "events": generator.events(),
        **{
            f"staged_{t.name}": generator.staged(t.name, t.keys, t.required)
            for t in TABLES
        },
    }
    tables["refetch_responses"] = generator.refetches(tables["feed_requests"])
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, schemas[name]), output_dir / f"{name}.parquet"
        )
