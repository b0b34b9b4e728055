"""In-memory reference implementation that applies change requests sequentially, used to verify the bulk jobs."""

import math
import operator
from copy import copy

from tests import tables

NUMERIC_COLUMNS = ("price", "quantity", "total")
ITEM_VALUE_COLUMNS = ("item_id", "invoice_id", *NUMERIC_COLUMNS)
ARITHMETIC_OPERATORS = {
    "add": operator.add,
    "subtract": operator.sub,
    "multiply": operator.mul,
    "divide": operator.truediv,
}


class RejectedError(Exception):
    pass


class UnmatchedError(Exception):
    pass


class InMemoryGraph:
    """A dictionary-backed invoice graph. ``edges`` maps each item uid to a list of (invoice id, date) pairs."""

    def __init__(self, data_dir: str, key_prefix: str) -> None:
        self.key_prefix = key_prefix
        self.invoices = {
            row.pop("id"): row for row in tables.read(data_dir, "invoice_nodes")
        }
        self.items = {
            row.pop("uid"): row for row in tables.read(data_dir, "item_nodes")
        }
        self.edges = {uid: [] for uid in self.items}
        for edge in tables.read(data_dir, "belongs_to"):
            if edge["src"] in self.items and edge["dst"] in self.invoices:
                self.edges[edge["src"]].append((edge["dst"], edge["edge_date"]))

    def contents(self) -> dict[str, list[tuple]]:
        return {
            "invoice_nodes": [
                (invoice_id, row["issued"], row["pos"])
                for invoice_id, row in self.invoices.items()
            ],
            "item_nodes": [
                (uid, *(row[column] for column in ITEM_VALUE_COLUMNS))
                for uid, row in self.items.items()
            ],
            "belongs_to": [
                (uid, *edge) for uid, edges in self.edges.items() for edge in edges
            ],
        }

    def invoices_of(self, uid: str) -> set[str]:
        return {invoice_id for invoice_id, _ in self.edges.get(uid, [])}

    def change_invoice(self, request: dict) -> None:
        op = request["op"]
        invoice_id = request["id"]
        new_id = request["new_id"]
        _require(op in ("upsert", "update", "rename", "delete"), RejectedError)
        _require(
            invoice_id is not None, RejectedError if op == "upsert" else UnmatchedError
        )
        _require(op != "rename" or new_id is not None, RejectedError)
        _require(op == "upsert" or invoice_id in self.invoices, UnmatchedError)
        if op == "upsert":
            self.invoices[invoice_id] = {
                "issued": request["issued"],
                "pos": request["pos"],
            }
        elif op == "update":
            self.invoices[invoice_id] |= _get_set_fields(request, ("issued", "pos"))
        elif op == "delete":
            _require(
                not any(invoice_id in self.invoices_of(uid) for uid in self.items),
                RejectedError,
            )
            del self.invoices[invoice_id]
        else:
            _require(new_id == invoice_id or new_id not in self.invoices, RejectedError)
            self.invoices[new_id] = self.invoices.pop(invoice_id)
            for edges in self.edges.values():
                edges[:] = [
                    (new_id if dst == invoice_id else dst, edge_date)
                    for dst, edge_date in edges
                ]

    def change_item(self, request: dict) -> None:
        op = request["op"]
        uid = request["uid"]
        target_id = request["target_id"]
        link_ops = ("create", "connect", "connect_or_create", "move")
        _require(
            op in ("update", "delete", "disconnect", *link_ops, *ARITHMETIC_OPERATORS),
            RejectedError,
        )
        _require(op == "create" or uid in self.items, UnmatchedError)
        if op == "update":
            self.items[uid] |= _validate_values(
                _get_set_fields(request, NUMERIC_COLUMNS)
            )
        elif op == "delete":
            del self.items[uid], self.edges[uid]
        elif op in ARITHMETIC_OPERATORS:
            column = request["field_name"]
            operand = request["operand"]
            _require(
                column in NUMERIC_COLUMNS
                and operand is not None
                and math.isfinite(operand),
                RejectedError,
            )
            _require(
                self.items[uid][column] is not None
                and (op != "divide" or operand != 0),
                RejectedError,
            )
            self.items[uid] |= _validate_values(
                {column: ARITHMETIC_OPERATORS[op](self.items[uid][column], operand)}
            )
        elif op == "disconnect":
            _require(target_id is not None, RejectedError)
            _require(target_id in self.invoices_of(uid), UnmatchedError)
            _require(len(self.invoices_of(uid)) == 2, RejectedError)
            self.edges[uid] = [edge for edge in self.edges[uid] if edge[0] != target_id]
        else:
            self._link(request)

    def run_nested(self, request: dict, operations: list[dict]) -> None:
        invoice_id = request["id"]
        _require(invoice_id in self.invoices, UnmatchedError)
        op_order = ["update", "delete", "disconnect", "connect", "create"]
        _require(
            all(operation["op"] in op_order for operation in operations), RejectedError
        )
        staged = copy(self)
        staged.invoices = {key: dict(values) for key, values in self.invoices.items()}
        staged.items, staged.edges = {
            uid: dict(values) for uid, values in self.items.items()
        }, dict(self.edges)
        staged.invoices[invoice_id] |= _get_set_fields(request, ("issued", "pos"))
        for operation in sorted(
            operations,
            key=lambda operation: (
                op_order.index(operation["op"]),
                operation["position"],
            ),
        ):
            staged._nested_step(invoice_id, operation)
        for uid in self.items.keys() & staged.items.keys():
            _require(
                staged.invoices_of(uid) == self.invoices_of(uid)
                or len(staged.invoices_of(uid)) == 1,
                RejectedError,
            )
        self.invoices, self.items, self.edges = (
            staged.invoices,
            staged.items,
            staged.edges,
        )

    def _link(self, request: dict) -> None:
        op = request["op"]
        uid = request["uid"]
        target_id = request["target_id"]
        _require(target_id is not None, RejectedError)
        values = (
            _validate_values({column: request[column] for column in ITEM_VALUE_COLUMNS})
            if op == "create"
            else self.items[uid]
        )
        can_create_invoice = op == "connect_or_create" or (
            op == "create" and request["on_create"] is not None
        )
        _require(
            target_id in self.invoices or can_create_invoice,
            UnmatchedError if op == "connect" else RejectedError,
        )
        _require(
            op in ("create", "move") or self.invoices_of(uid) <= {target_id},
            RejectedError,
        )
        uid = f"{self.key_prefix}:{request['seq']}" if op == "create" else uid
        self.invoices.setdefault(
            target_id, dict(request["on_create"] or {"issued": None, "pos": None})
        )
        self.items[uid], self.edges[uid] = values, [(target_id, request["edge_date"])]

    def _nested_step(self, invoice_id: str, operation: dict) -> None:
        op, uid = operation["op"], operation["uid"]
        is_linked = invoice_id in self.invoices_of(uid)
        if op == "create":
            uid = f"{self.key_prefix}:{operation['seq']}:{operation['position']}"
            self.items[uid] = _validate_values(
                {column: operation[column] for column in ITEM_VALUE_COLUMNS}
            )
            self.edges[uid] = [(invoice_id, operation["edge_date"])]
        elif op == "update":
            values = _validate_values(_get_set_fields(operation, ITEM_VALUE_COLUMNS))
            if is_linked:
                self.items[uid] |= values
        elif op == "delete" and is_linked:
            del self.items[uid], self.edges[uid]
        elif op in ("connect", "disconnect") and uid in self.items:
            other_edges = [edge for edge in self.edges[uid] if edge[0] != invoice_id]
            self.edges[uid] = (
                [*other_edges, (invoice_id, operation["edge_date"])]
                if op == "connect"
                else other_edges
            )


def apply_and_get_status(apply_fn, *args) -> str:
    try:
        apply_fn(*args)
    except RejectedError:
        return "refused"
    except UnmatchedError:
        return "unmatched"
    return "applied"


def _require(condition: bool, error_type: type[Exception]) -> None:
    if not condition:
        raise error_type


def _get_set_fields(request: dict, columns: tuple[str, ...]) -> dict:
    return {
        column: request[column]
        for column in columns
        if column in (request["set_fields"] or [])
    }


def _validate_values(values: dict) -> dict:
    for column, value in values.items():
        _require(
            (
                column == "total"
                if value is None
                else column not in NUMERIC_COLUMNS or math.isfinite(value)
            ),
            RejectedError,
        )
    return values
