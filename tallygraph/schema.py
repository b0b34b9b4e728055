"""Schema definitions for a graph and its source tables. These drive all validation and loading."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum


class Kind(Enum):
    """The scalar types supported for graph fields."""

    ID = "id"
    STRING = "string"
    FLOAT = "float"
    DATE = "date"

    @property
    def stored_type(self) -> str:
        """The Spark type of the field in a node or edge table."""
        return {Kind.FLOAT: "double", Kind.DATE: "date"}.get(self, "string")

    @property
    def document_type(self) -> str:
        """The Spark type of the field in a document, where dates are unparsed strings."""
        return "double" if self is Kind.FLOAT else "string"


@dataclass(frozen=True)
class Field:
    """A graph property. ``name`` is its field name in documents; ``stored_as`` optionally overrides its column name."""

    name: str
    kind: Kind
    required: bool = False
    deprecated: bool = False
    stored_as: str | None = None

    @property
    def column(self) -> str:
        """The field's column name in the stored table."""
        return self.stored_as or self.name


@dataclass(frozen=True)
class NodeType:
    """A node type, stored in ``table`` and identified by the string column ``key``.

    A node is of this type only if it has all of ``labels``.
    """

    name: str
    table: str
    key: str
    fields: tuple[Field, ...]
    extra_labels: tuple[str, ...] = ()

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels required on a node of this type."""
        return (self.name, *self.extra_labels)

    @property
    def value_fields(self) -> tuple[Field, ...]:
        """The non-key fields."""
        return tuple(field for field in self.fields if field.column != self.key)

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns of the stored table."""
        return [field.column for field in self.value_fields]

    @property
    def numeric_fields(self) -> tuple[Field, ...]:
        """The fields that support arithmetic."""
        return tuple(field for field in self.fields if field.kind is Kind.FLOAT)

    @property
    def columns(self) -> list[str]:
        """The columns of the stored table."""
        return [self.key, *self.value_columns]

    @property
    def ddl(self) -> str:
        """The Spark schema of the stored table, as a DDL string."""
        return _build_ddl([self.key], self.value_fields)


@dataclass(frozen=True)
class EdgeType:
    """A many-to-one edge type from a child (``src``) to its parent (``dst``).

    ``member`` names the field that holds the list of children in a parent's document.
    """

    name: str
    table: str
    member: str
    fields: tuple[Field, ...] = ()

    @property
    def value_columns(self) -> list[str]:
        """The stored columns other than ``src`` and ``dst``."""
        return [field.column for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The columns of the stored table."""
        return ["src", "dst", *self.value_columns]

    @property
    def ddl(self) -> str:
        """The Spark schema of the stored table, as a DDL string."""
        return _build_ddl(["src", "dst"], self.fields)


@dataclass(frozen=True)
class GraphSchema:
    """A graph schema in which each parent has a unique id, and each child a generated key and one edge to a parent."""

    parent: NodeType
    child: NodeType
    edge: EdgeType

    def __post_init__(self) -> None:
        if Field(self.parent.key, Kind.ID, required=True) not in self.parent.fields:
            raise ValueError(
                f"the key of {self.parent.name} must be a required ID field named {self.parent.key!r}"
            )
        if self.child.value_fields != self.child.fields:
            raise ValueError(
                f"the key of {self.child.name} is generated and cannot be one of its fields"
            )
        columns = self.parent.columns + self.child.columns + self.edge.columns
        duplicate_columns = sorted(
            {column for column in columns if columns.count(column) > 1}
        )
        if duplicate_columns:
            raise ValueError(
                f"stored columns must differ between tables; use stored_as for {duplicate_columns}"
            )

    @property
    def elements(self) -> tuple[NodeType, NodeType, EdgeType]:
        """The two node types and the edge type."""
        return self.parent, self.child, self.edge

    def node_type(self, label: str) -> NodeType:
        """Return the node type that has ``label``."""
        for node_type in (self.parent, self.child):
            if label in node_type.labels:
                return node_type
        raise ValueError(f"no node type has the label {label!r}")


@dataclass(frozen=True)
class SourceMapping:
    """A mapping from parent and child source tables to documents of ``schema``.

    ``parent_key`` is an integer column that determines the load order and becomes the parent's id.
    ``parent_fields`` and ``child_fields`` map document fields to source columns; unmapped fields are omitted.
    """

    schema: GraphSchema
    parent_key: str
    child_key: str
    foreign_key: str
    parent_fields: Mapping[str, str]
    child_fields: Mapping[str, str]

    def __post_init__(self) -> None:
        for node_type, mapping in (
            (self.schema.parent, self.parent_fields),
            (self.schema.child, self.child_fields),
        ):
            unknown = sorted(set(mapping) - {field.name for field in node_type.fields})
            missing = [
                field.name
                for field in node_type.fields
                if field.required and field.name not in mapping
            ]
            if unknown or missing:
                raise ValueError(
                    f"mapping of {node_type.name}: unknown members {unknown}, unmapped required {missing}"
                )
        if self.parent_fields[self.schema.parent.key] != self.parent_key:
            raise ValueError(
                f"{self.schema.parent.key!r} must be mapped from the primary key {self.parent_key!r}"
            )

    @property
    def head_fields(self) -> list[Field]:
        """The parent fields populated from the source."""
        return [
            field
            for field in self.schema.parent.fields
            if field.name in self.parent_fields
        ]

    @property
    def node_fields(self) -> list[Field]:
        """The child fields populated from the source."""
        return [
            field
            for field in self.schema.child.fields
            if field.name in self.child_fields
        ]

    @property
    def own_node_fields(self) -> list[Field]:
        """``node_fields`` excluding any mapped from the foreign key, which the edge already represents."""
        return [
            field
            for field in self.node_fields
            if self.child_fields[field.name] != self.foreign_key
        ]

    @property
    def identity_member(self) -> str | None:
        """The name of the child field mapped from its source key, or None if there is none."""
        return next(
            (
                field.name
                for field in self.node_fields
                if self.child_fields[field.name] == self.child_key
            ),
            None,
        )

    @property
    def identity_field(self) -> Field:
        """The field named by ``identity_member``, used to match a stored child to its source row."""
        if self.identity_member is None:
            raise ValueError(
                f"no field of {self.schema.child.name} is mapped from {self.child_key!r}"
            )
        return next(
            field for field in self.node_fields if field.name == self.identity_member
        )


@dataclass(frozen=True)
class CsvTable:
    """A source table loaded from a CSV file. ``columns`` maps column names to Spark types, in file order."""

    name: str
    file_name: str
    columns: Mapping[str, str]
    primary_key: str
    foreign_key: str | None = None


def _build_ddl(keys: list[str], fields: tuple[Field, ...]) -> str:
    return ", ".join(
        [f"{key} string" for key in keys]
        + [f"{f.column} {f.kind.stored_type}" for f in fields]
    )
