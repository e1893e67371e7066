"""The registered Avro schemas of the telemetry record, and the rules by which one may read another."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame

from fleetmeter.schema import to_ddl

# Each Avro primitive with its SQL type.
SQL_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "bytes": "binary",
    "string": "string",
}
# The other types as which Avro lets a written type be read.
_TYPE_PROMOTIONS = {
    "int": ("long", "float", "double"),
    "long": ("float", "double"),
    "float": ("double",),
    "bytes": ("string",),
    "string": ("bytes",),
}
_MAX_VERSIONS = 10_000


class SchemaError(ValueError):
    """A schema is not supported, or data does not fit it."""


@dataclass(frozen=True)
class Field:
    """A field of a primitive type, or of a union of null and one primitive type."""

    name: str
    type: str
    branches: tuple[str, ...] = ()
    has_default: bool = False
    default: Any = None

    @classmethod
    def parse(cls, declaration: Mapping[str, Any]) -> Self:
        """Read one entry of a record schema's ``fields``."""
        declared = declaration["type"]
        is_union = isinstance(declared, list)
        kinds = [
            kind["type"] if isinstance(kind, dict) else kind
            for kind in (declared if is_union else [declared])
        ]
        valued = [kind for kind in kinds if kind != "null"]
        if len(valued) != 1 or valued[0] not in SQL_TYPES:
            raise SchemaError(
                f"Field {declaration['name']} has the unsupported type {declared}"
            )
        branches = tuple(kinds) if is_union else ()
        return cls(
            declaration["name"],
            valued[0],
            branches,
            "default" in declaration,
            declaration.get("default"),
        )

    @property
    def sql_type(self) -> str:
        """The type of the field's column."""
        return SQL_TYPES[self.type]

    @property
    def nullable(self) -> bool:
        """Whether the field may be null."""
        return "null" in self.branches

    def reads(self, written: "Field") -> bool:
        """Whether every value of a written field is also a value of this one."""
        fits = self.type == written.type or self.type in _TYPE_PROMOTIONS.get(
            written.type, ()
        )
        return fits and (self.nullable or not written.nullable)


@dataclass(frozen=True)
class RecordSchema:
    """A flat Avro record schema: its JSON text, and its fields by name in wire order."""

    text: str
    fields: Mapping[str, Field]

    @classmethod
    def parse(cls, text: str) -> Self:
        """Read a schema from its JSON text."""
        fields = map(Field.parse, json.loads(text)["fields"])
        return cls(text, {field.name: field for field in fields})

    @property
    def sql_schema(self) -> str:
        """The columns that records of this schema have."""
        return to_ddl((name, field.sql_type) for name, field in self.fields.items())

    def check_reads(self, writer: "RecordSchema") -> None:
        """Refuse to read another schema's records unless each field has a value or a default for them."""
        for name, field in self.fields.items():
            if name not in writer.fields and not field.has_default:
                raise SchemaError(f"Field {name} was added without a default")
            if name in writer.fields and not field.reads(writer.fields[name]):
                raise SchemaError(f"Field {name} cannot read the values written for it")


def load_registry(schema_versions: DataFrame) -> dict[int, RecordSchema]:
    """The schemas of a registry table by version. They are settings of a job, and their number is checked."""
    rows = schema_versions.select("schema_version", "schema_text").take(
        _MAX_VERSIONS + 1
    )
    if len(rows) > _MAX_VERSIONS:
        raise SchemaError(
            f"A registry holds at most {_MAX_VERSIONS} versions of one record"
        )
    return {version: RecordSchema.parse(text) for version, text in rows}
