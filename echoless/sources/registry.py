"""Load Avro schemas from a schema registry table, reading only those that a job needs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from echoless.functions.avro_decoding import framed_schema_id
from echoless.functions.avro_schema import AvroType, SchemaError, parse_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    schema: AvroType

    @classmethod
    def of(cls, row: Row) -> "RegisteredSchema":
        schema = parse_schema(row.schema_text)
        return cls(row.schema_id, row.subject_name, row.schema_version, schema)


@dataclass(frozen=True)
class Registry:
    """A subset of the registered schemas, plus the IDs of those with no Spark type equivalent."""

    entries: tuple[RegisteredSchema, ...]
    unsupported: tuple[int, ...] = ()

    @property
    def schemas(self) -> dict[int, AvroType]:
        return {entry.schema_id: entry.schema for entry in self.entries}


def load_referenced_schemas(registry_df: DataFrame, messages: DataFrame) -> Registry:
    """Load only the schemas referenced by the stored messages."""
    schema_ids = messages.select(
        framed_schema_id(F.col("msg_value")).alias("schema_id")
    ).distinct()
    entries, unsupported_ids = [], []
    for row in sorted(registry_df.join(schema_ids, "schema_id", "left_semi").collect()):
        try:
            entries.append(RegisteredSchema.of(row))
        except SchemaError as error:
            log.warning(
                "messages of schema %d will be quarantined: %s", row.schema_id, error
            )
            unsupported_ids.append(row.schema_id)
    return Registry(tuple(entries), tuple(unsupported_ids))


def find_schema(
    registry_df: DataFrame, subject: str, version: int | None = None
) -> RegisteredSchema:
    """Return the given schema version of a subject, defaulting to the latest."""
    versions = registry_df.filter(F.col("subject_name") == subject)
    if version is not None:
        versions = versions.filter(F.col("schema_version") == version)
    if (row := versions.orderBy(F.desc("schema_version"), "schema_id").first()) is None:
        raise LookupError(
            f"no schema for subject {subject!r}, version {version or 'any'}"
        )
    return RegisteredSchema.of(row)
