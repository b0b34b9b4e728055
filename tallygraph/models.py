"""Graph schemas and source mappings for the invoice/item and customer/order models."""

from tallygraph.schema import (
    CsvTable,
    EdgeType,
    Field,
    GraphSchema,
    Kind,
    NodeType,
    SourceMapping,
)

# The invoice graph's labels, member names and required fields match those used by producers and existing graphs.
INVOICE = NodeType(
    name="Invoice",
    table="invoice_nodes",
    key="id",
    fields=(
        Field("id", Kind.ID, required=True),
        Field("issued", Kind.DATE),
        Field("pos", Kind.STRING),
    ),
)

ITEM = NodeType(
    name="InvoiceItem",
    table="item_nodes",
    key="uid",
    extra_labels=("PGInvoice",),
    fields=(
        Field("itemId", Kind.ID, required=True, stored_as="item_id"),
        Field("invoiceId", Kind.ID, required=True, stored_as="invoice_id"),
        Field("price", Kind.FLOAT, required=True),
        Field("quantity", Kind.FLOAT, required=True),
        Field("total", Kind.FLOAT, deprecated=True),
    ),
)

BELONGS_TO = EdgeType(
    name="BELONGS_TO",
    table="belongs_to",
    member="items",
    fields=(Field("date", Kind.DATE, stored_as="edge_date"),),
)

INVOICE_GRAPH = GraphSchema(INVOICE, ITEM, BELONGS_TO)

# Maps each document field to its source column.
INVOICE_SOURCE = SourceMapping(
    schema=INVOICE_GRAPH,
    parent_key="id",
    child_key="id",
    foreign_key="invoice_id",
    parent_fields={"id": "id", "issued": "issue_date", "pos": "pos"},
    child_fields={
        "itemId": "id",
        "invoiceId": "invoice_id",
        "price": "price",
        "quantity": "quantity",
    },
)

# File names and schemas of the CSV exports. Column types match the source database.
INVOICES_CSV = CsvTable(
    name="invoices",
    file_name="invoices.csv",
    columns={"id": "bigint", "issue_date": "date", "pos": "string"},
    primary_key="id",
)

# Columns are read by position: price comes before quantity, although the CSV header lists them in reverse order.
ITEMS_CSV = CsvTable(
    name="invoice_items",
    file_name="invoice-items.csv",
    columns={
        "invoice_id": "bigint",
        "id": "bigint",
        "price": "double",
        "quantity": "decimal(10,2)",
    },
    primary_key="id",
    foreign_key="invoice_id",
)

CUSTOMER_GRAPH = GraphSchema(
    parent=NodeType(
        name="Customer",
        table="customer_nodes",
        key="id",
        fields=(
            Field("id", Kind.ID, required=True),
            Field("name", Kind.STRING, required=True),
        ),
    ),
    child=NodeType(
        name="Order",
        table="order_nodes",
        key="uid",
        fields=(
            Field("id", Kind.ID, stored_as="order_id"),
            Field("amount", Kind.FLOAT, required=True),
            Field("placed", Kind.DATE, required=True),
        ),
    ),
    edge=EdgeType(name="PLACED_BY", table="placed_by", member="orders"),
)

CUSTOMER_SOURCE = SourceMapping(
    schema=CUSTOMER_GRAPH,
    parent_key="c_custkey",
    child_key="o_orderkey",
    foreign_key="o_custkey",
    parent_fields={"id": "c_custkey", "name": "c_name"},
    child_fields={
        "id": "o_orderkey",
        "amount": "o_totalprice",
        "placed": "o_orderdate",
    },
)
