"""Input tables for the tests. All rows are synthetic, and much of the text is intentionally malformed."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
DAY = pa.date32()
TIME = pa.timestamp("us")
_REQUEST_METADATA_FIELDS = {"seq": LONG, "sent_at": TIME}
_INVOICE_HEADER_FIELDS = {"issued": DAY, "pos": TEXT}
_ITEM_FIELDS = {
    "item_id": TEXT,
    "invoice_id": TEXT,
    "price": DOUBLE,
    "quantity": DOUBLE,
    "total": DOUBLE,
}
_CREATE_ENTRY_TYPE = pa.struct(
    {
        "node": pa.struct(
            {"itemId": TEXT, "invoiceId": TEXT, "price": DOUBLE, "quantity": DOUBLE}
        )
    }
)
_CREATE_ENTRIES_TYPE = pa.struct({"create": pa.list_(_CREATE_ENTRY_TYPE)})
_OPERATION_TYPE = pa.struct(
    {"op": TEXT, "uid": TEXT}
    | _ITEM_FIELDS
    | {"set_fields": pa.list_(TEXT), "edge_date": DAY}
)

TABLE_SCHEMAS = {
    "invoices": {"id": LONG, "issue_date": DAY, "pos": TEXT},
    "invoice_items": {
        "id": LONG,
        "invoice_id": LONG,
        "price": DOUBLE,
        "quantity": pa.decimal128(10, 2),
    },
    "csv_lines": {
        "export_id": LONG,
        "file_name": TEXT,
        "line_no": LONG,
        "line_text": TEXT,
    },
    "invoice_documents": _REQUEST_METADATA_FIELDS
    | {"id": TEXT, "issued": TEXT, "pos": TEXT, "items": _CREATE_ENTRIES_TYPE},
    "invoice_requests": _REQUEST_METADATA_FIELDS | {"body": TEXT},
    "invoice_nodes": {"id": TEXT} | _INVOICE_HEADER_FIELDS,
    "item_nodes": {"uid": TEXT} | _ITEM_FIELDS,
    "belongs_to": {"src": TEXT, "dst": TEXT, "edge_date": DAY},
    "invoice_changes": _REQUEST_METADATA_FIELDS
    | {"op": TEXT, "id": TEXT}
    | _INVOICE_HEADER_FIELDS
    | {"set_fields": pa.list_(TEXT), "new_id": TEXT},
    "item_changes": _REQUEST_METADATA_FIELDS
    | {"op": TEXT, "uid": TEXT, "target_id": TEXT, "edge_date": DAY}
    | _ITEM_FIELDS
    | {
        "set_fields": pa.list_(TEXT),
        "field_name": TEXT,
        "operand": DOUBLE,
        "on_create": pa.struct(_INVOICE_HEADER_FIELDS),
    },
    "nested_requests": _REQUEST_METADATA_FIELDS
    | {"id": TEXT}
    | _INVOICE_HEADER_FIELDS
    | {"set_fields": pa.list_(TEXT), "operations": pa.list_(_OPERATION_TYPE)},
    "raw_nodes": {"node_id": LONG, "labels": pa.list_(TEXT), "props": TEXT},
    "raw_edges": {
        "edge_id": LONG,
        "edge_type": TEXT,
        "src": LONG,
        "dst": LONG,
        "props": TEXT,
    },
    "customer": {"c_custkey": LONG, "c_name": TEXT},
    "orders": {
        "o_orderkey": LONG,
        "o_custkey": LONG,
        "o_totalprice": DOUBLE,
        "o_orderdate": TIME,
    },
}

BASE_TIMESTAMP = datetime(2026, 11, 1, 12)

POS_VALUES = [
    None,
    "",
    "NULL",
    "WEB-0001",
    "WEB-0001",
    "web-0001",
    " WEB-0001",
    "KSK-0003",
    "SHP-0002",
    "50%_OFF",
]
POS_VALUES += ['a,"b"\\\n', "Café", "Café", "\U0001f9fe", "Ｗ"]
DATES = [None, date(1970, 1, 1), date(2025, 1, 1), date(2025, 3, 1), date(2025, 6, 1)]
DATES += [date(2026, 7, 1), date(1500, 2, 3)]
DATE_STRINGS = [
    "2025-02-29",
    "2025-2-3",
    "2025",
    "",
    " 2025-01-01",
    "2025-01-01\n",
    "0000-01-01",
    "2025-01-01T10:00:00",
]
NUMBERS = [0.0, -2.5, 0.5, 1.0, 2.0, 3.0, 10.0, 20.0, 24.0, 50.0, 64.25, 101.0, 600.0]
INVALID_NUMBERS = [None, nan, inf, -inf]

CSV_IDS = [
    "",
    '""',
    " 7 ",
    '" +007"',
    "-3",
    "7.0",
    "1e2",
    "9223372036854775807",
    "9223372036854775808",
]
CSV_IDS += ["x", "\t7", "٧"]
CSV_NUMBERS = [
    "",
    '""',
    ".75",
    "6.",
    ".",
    "+1.005",
    "-2.345",
    "1e2",
    "1E-400",
    "1e999",
    "NaN",
    "Infinity",
]
CSV_NUMBERS += ["1d", "0x10", '"12,5"', "99999999.994", "99999999.995", " 3 ", "1 000"]
CSV_STRINGS = ["", '""', "NULL", " a ", '"a,""b"""', "a\\", '"a\\"', 'a"b', '"a"b']
CSV_STRINGS += ['"open', '""""', '"two\nlines"', "\U0001f9fe"]

JSON_VALUES = [
    "null",
    "true",
    "5",
    "-5",
    "5.0",
    "5e0",
    "2.5",
    '"5"',
    '""',
    '"\\u00e9\\n"',
    "[]",
    "[null]",
    "[1]",
    "{}",
]
JSON_VALUES += ['{"a": 1}', '"2025-02-30"', '"2025-02-28"', "12345678901234567890"]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"input": 5}',
    '{"input": null}',
    '{"Input": {}}',
    "{'input': {}}",
]
MALFORMED_BODIES += [
    '{"input": []} x',
    '{"input": []},1] ',
    '{"input": [],}',
    '{"input": [NaN]}',
]
MALFORMED_BODIES += ['{"input": {"id": "1"']


def write(data_dir: Path, **rows: list) -> str:
    """Write every table to ``data_dir``. A table is empty unless its rows are passed as tuples or dicts."""
    for table_name in TABLE_SCHEMAS:
        add_file(data_dir, table_name, rows.get(table_name, []))
    return str(data_dir)


def add_file(data_dir: Path | str, table_name: str, rows: list) -> None:
    """Append ``rows`` to a table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(TABLE_SCHEMAS[table_name], row, strict=True))
        )
        for row in rows
    ]
    file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[table_name])), file_path
    )


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate small tables with low key cardinality and one hot key, covering nearly every edge case of each job."""
    generator = _TableGenerator(seed)
    return {
        table_name: getattr(generator, table_name)() for table_name in TABLE_SCHEMAS
    }


class _TableGenerator(Random):
    def mostly(self, default: object, alternatives: list, rate: float = 0.1):
        return self.choice(alternatives) if self.random() < rate else default

    def key(self, num_keys: int) -> int:
        return self.mostly(self.randrange(num_keys), [7], 1 / 3)

    def invoice_id(self) -> str | None:
        return self.mostly(str(self.key(70)), [None, "", "007", "W-1", "w-1", "W-1 "])

    def number(self, error_rate: float = 0.05) -> float | None:
        return self.mostly(self.choice(NUMBERS), INVALID_NUMBERS, error_rate)

    def sent(self, seq: int) -> tuple[int, datetime]:
        return seq * 3 - 10, BASE_TIMESTAMP + timedelta(
            hours=seq // 2 + self.mostly(0, [-30, 200])
        )

    def with_copies(self, rows: list) -> list:
        rows += self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))

    def invoices(self) -> list:
        return [
            (key, self.choice(DATES), self.choice(POS_VALUES[:4]))
            for key in [*range(-2, 30), *range(33, 60), 2**40]
        ]

    def invoice_items(self) -> list:
        rows = []
        for key in range(200):
            invoice_id = self.mostly(key % 50 - 2, [7, 7, 7, 7, None, 2**40, 999], 0.4)
            inject_errors = invoice_id is not None and 20 < invoice_id < 40
            quantity = self.mostly(
                Decimal(self.choice(["1", "3", "-2.5"])), [None], 0.1 * inject_errors
            )
            rows.append(
                (
                    key,
                    invoice_id,
                    self.mostly(2.0, [self.number(0.4 * inject_errors)], 0.5),
                    quantity,
                )
            )
        return rows

    def csv_lines(self) -> list:
        rows = [
            (90, "invoices.csv", 1, "no,date,pos"),
            (90, "notes.txt", 2, "1,2025-01-01,a"),
        ]
        rows += [
            (91, "invoice-items.csv", 2, ",900,1,1"),
            (92, "invoice-items.csv", 2, "1,901,1,1"),
        ]
        for export_id in range(12):
            error_rate = [0, 0, 0.03, 0.4][export_id % 4]
            invoice_ids = [str(export_id * 10 + n) for n in range(14)]
            invoices = [
                [
                    self.mostly(key, CSV_IDS, error_rate),
                    self.mostly("2025-01-31", DATE_STRINGS, error_rate),
                    self.mostly("P1", CSV_STRINGS, error_rate * 2),
                ]
                for key in invoice_ids
            ]
            error_rate = [0, 0.05, 0.03, 0.3][export_id % 4]
            items = [
                [
                    self.mostly(self.choice(invoice_ids), CSV_IDS, error_rate),
                    self.mostly(str(export_id * 35 + n), CSV_IDS[:7], error_rate),
                ]
                + [
                    self.mostly(str(self.choice(NUMBERS)), CSV_NUMBERS, error_rate * 2)
                    for _ in range(2)
                ]
                for n in range(40)
            ]
            for file_name, records in (
                ("invoices.csv", invoices),
                ("invoice-items.csv", items),
            ):
                malformed_rate = 0.1 * (export_id % 4 == 3)
                lines = [
                    self.mostly(",".join(record), ["", "1", "1,,,,"], malformed_rate)
                    for record in records
                ]
                rows += [
                    (export_id, file_name, line_no, line)
                    for line_no, line in enumerate(["header", *lines], 1)
                ]
        return rows

    def invoice_documents(self) -> list:
        rows = []
        for seq in range(150):
            error_rate = 0.06 * (seq > 5)
            id_fields = {
                "itemId": self.mostly("1", [None], error_rate),
                "invoiceId": self.mostly("", [None], error_rate),
            }
            num_items = self.randrange(4)
            nodes = [
                id_fields
                | {
                    "price": self.number(error_rate),
                    "quantity": self.number(error_rate),
                }
                for _ in range(num_items)
            ]
            entries = [
                self.mostly({"node": node}, [None, {"node": None}], error_rate)
                for node in nodes
            ]
            key = self.invoice_id() if error_rate else f"new-{seq}"
            issued = self.mostly(
                self.choice([None, "2026-10-25", "2026-11-02"]),
                DATE_STRINGS,
                error_rate * 2,
            )
            items = self.mostly({"create": entries}, [None, {"create": None}])
            rows.append((*self.sent(seq), key, issued, self.choice(POS_VALUES), items))
        return rows

    def json_object(self, fields: dict[str, str], error_rate: float) -> str:
        pairs = [
            (name, self.mostly(value, JSON_VALUES, error_rate))
            for name, value in fields.items()
            if self.random() > error_rate / 2
        ]
        if self.random() < error_rate * 2:
            pairs.append(
                (
                    self.choice([*fields, "ID", "a.b", "", "nöte"]),
                    self.choice(JSON_VALUES),
                )
            )
        self.shuffle(pairs)
        return (
            "{"
            + ",\n ".join(f"{json.dumps(name)} : {value}" for name, value in pairs)
            + "}"
        )

    def one_or_list(self, values: list[str], error_rate: float) -> str:
        values = [self.mostly(value, JSON_VALUES, error_rate) for value in values]
        return (
            values[0]
            if len(values) == 1 and self.random() < 0.6
            else f"[{','.join(values)}]"
        )

    def json_document(self, error_rate: float) -> str:
        node = {
            "itemId": "1",
            "invoiceId": '"x"',
            "price": "1.5",
            "quantity": "2",
            "total": "1e1",
        }
        edge = {"date": '"2025-06-01"'}
        entries = [
            self.json_object(
                {
                    "node": self.json_object(node, error_rate),
                    "edge": self.json_object(edge, error_rate),
                },
                error_rate,
            )
            for _ in range(self.randrange(3))
        ]
        items = self.json_object(
            {"create": self.one_or_list(entries, error_rate)}, error_rate
        )
        key = self.choice(["{}", '"{}"']).format(
            self.mostly(self.randrange(30, 230), [100], 0.2)
        )
        document = {
            "id": key,
            "issued": '"2026-11-01"',
            "pos": json.dumps(self.choice(POS_VALUES)),
            "items": items,
        }
        return self.json_object(document, error_rate)

    def invoice_requests(self) -> list:
        bodies = list(MALFORMED_BODIES)
        for error_rate in [0, 0.1] * 150:
            documents = [
                self.json_document(error_rate)
                for _ in range(self.choice([0, 1, 1, 1, 2, 2, 3]))
            ]
            bodies.append(
                self.json_object(
                    {"input": self.one_or_list(documents, error_rate)}, error_rate
                )
            )
        return [(*self.sent(seq), body) for seq, body in enumerate(bodies)]

    def invoice_nodes(self) -> list:
        keys = [*map(str, range(40)), "", "007", "W-1", "w-1", "\U0001f9fe", "Ｗ"]
        return [(key, self.choice(DATES), self.choice(POS_VALUES)) for key in keys]

    def item_nodes(self) -> list:
        rows = []
        for key in range(120):
            numbers = (
                self.mostly(2.0, NUMBERS, 0.7),
                self.choice(NUMBERS[:9]),
                self.mostly(None, NUMBERS, 0.6),
            )
            default_values = (str(key), str(key % 50), *numbers)
            duplicates = [
                ("9", "7", 2.0, 3.0, None),
                ("L-1", "gone", 0.0, 1.0, 1.0),
                ("L-1", "gone", -0.0, 1.0, 1.0),
            ]
            rows.append((f"n{key}", *self.mostly(default_values, duplicates, 0.15)))
        return [
            *rows,
            ("g1:0", "", "\U0001f9fe", 1.0, 1.0, None),
            ("g7:x", "Ｗ", "7", 1.0, 1.0, None),
        ]

    def belongs_to(self) -> list:
        base_edges = [
            (f"n{key}", self.mostly(str(key % 50 - 2), ["7"], 0.25))
            for key in range(125)
            if key % 50 % 9
        ]
        extra_edges = [
            (
                f"n{self.randrange(125)}",
                self.choice(["W-1", "Ｗ", str(self.randrange(60))]),
            )
            for _ in range(30)
        ]
        return [
            (*edge, self.choice(DATES))
            for edge in self.with_copies(base_edges + extra_edges)
        ]

    def named(self, columns: list[str]) -> list | None:
        return self.mostly(
            [column for column in [*columns, "Pos", None] if self.random() < 0.5],
            [None],
        )

    def invoice_changes(self) -> list:
        ops = [
            "upsert",
            "upsert",
            "update",
            "update",
            "rename",
            "rename",
            "delete",
            "archive",
        ]
        fields = ["issued", "pos"]
        values = [
            (
                self.choice(ops),
                self.invoice_id(),
                self.choice(DATES[:2]),
                self.choice(POS_VALUES[:3]),
                self.named(fields),
            )
            for _ in range(400)
        ]
        return self.with_copies(
            [
                (*self.sent(seq), *row, self.invoice_id())
                for seq, row in enumerate(values)
            ]
        )

    def item_changes(self) -> list:
        ops = ["create", "update", "add", "subtract", "multiply", "divide"]
        ops += ["disconnect", "connect", "move", "connect_or_create"]
        rows = []
        for seq in range(700):
            op = self.mostly(self.choice(ops), ["delete", "archive"], 0.08)
            key = self.key(130)
            key += op == "delete" and key == 7
            uid = None if op == "create" else self.mostly(f"n{key}", [None], 0.03)
            edge = (
                self.mostly(self.invoice_id(), [str(key % 50 - 2)], 0.4),
                self.choice(DATES),
            )
            values = (
                self.mostly("1", [None], 0.05),
                "x",
                self.number(),
                self.number(),
                self.number(0.3),
            )
            field_name = self.choice(
                ["price", "quantity", "total", "total", "Price", None]
            )
            arithmetic_args = (field_name, self.mostly(self.number(), [1e307]))
            on_create = self.mostly(
                None,
                [{"issued": self.choice(DATES), "pos": self.choice(POS_VALUES)}],
                0.5,
            )
            metadata = self.sent(seq)
            set_fields = self.named(["price", "quantity", "total"])
            rows.append(
                (
                    *metadata,
                    op,
                    uid,
                    *edge,
                    *values,
                    set_fields,
                    *arithmetic_args,
                    on_create,
                )
            )
        return self.with_copies(rows)

    def nested_requests(self) -> list:
        ops = [
            {"op": "connect", "uid": "n9"},
            {"op": "delete", "uid": "n10"},
            {"op": "create"},
            None,
        ]
        op_lists = [None, [], ops[:1], ops[:2], ops[:3], ops]
        return [
            (seq, BASE_TIMESTAMP, "8", None, "P1", ["pos"], operations)
            for seq, operations in enumerate(op_lists)
        ]

    def raw_nodes(self) -> list:
        label_variants = [
            [],
            [None],
            ["invoice"],
            ["InvoiceItem"],
            ["PGInvoice", None, "PGInvoice"],
        ]
        label_variants += [
            ["Archived", "Invoice"],
            ["PGInvoice", "InvoiceItem", "Invoice"],
        ]
        rows = []
        for key in range(240):
            invoice = {
                "id": self.choice(["{}", '"{}"']).format(self.key(90)),
                "issued": '"2025-01-01"',
                "pos": '"a"',
            }
            item = {
                "itemId": str(key),
                "invoiceId": '"1"',
                "price": "2.0",
                "quantity": "2",
                "total": "null",
            }
            labels, fields = (
                (["Invoice"], invoice)
                if key < 80
                else (["PGInvoice", "InvoiceItem"], item)
            )
            props = self.mostly(
                self.json_object(fields, 0.1), ["{}", "[]", "5", "{", "{} x"], 0.05
            )
            rows.append((key, self.mostly(labels, label_variants, 0.2), props))
        return rows

    def raw_edges(self) -> list:
        edge_types = [
            self.mostly("BELONGS_TO", ["belongs_to", "CORRECTS"]) for _ in range(260)
        ]
        props = [
            self.mostly(
                self.json_object({"date": '"2025-01-01"'}, 0.3), ["{}", "[]"], 0.4
            )
            for _ in edge_types
        ]
        return [
            (key, edge_type, self.randrange(60, 250), self.key(90), props[key])
            for key, edge_type in enumerate(edge_types)
        ]

    def customer(self) -> list:
        return [
            (key, self.mostly(f"Customer {key}", [None, ""], 0.3)) for key in range(25)
        ]

    def orders(self) -> list:
        timestamps = [
            self.mostly(BASE_TIMESTAMP + timedelta(hours=7 * key), [None], 0.05)
            for key in range(70)
        ]
        return [
            (key, self.mostly(self.key(30), [None]), self.number(), timestamp)
            for key, timestamp in enumerate(timestamps)
        ]
