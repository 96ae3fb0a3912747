"""Load Avro topics into a table, adding columns as producer schemas evolve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoless.functions.avro_resolution import field_default, is_lossless_conversion
from echoless.functions.avro_schema import AvroField, AvroType
from echoless.model import TOPIC_POSITION
from echoless.operators.avro import decode_avro
from echoless.operators.conform import table_column, table_columns
from echoless.operators.quarantine import UNSUPPORTED_SCHEMA, clear_valid_raw_bytes
from echoless.sources.folders import Folder
from echoless.sources.registry import RegisteredSchema, load_referenced_schemas
from echoless.sources.tables import AppendTable
from echoless.streaming.delivery import with_quarantine, start_batches

_METADATA_SCHEMA = "topic string, partition_id int, msg_offset bigint, schema_id bigint"
_METADATA_COLUMNS = (*TOPIC_POSITION, "schema_id")


class EvolvingTable:
    """A table with additive schema evolution, starting from message metadata and ``initial``.

    Stored rows are never rewritten. Each keeps its writer schema ID, so columns added later are
    read as their declared defaults. Messages that can't be decoded, or whose schema has a field
    incompatible with the column of the same name, become dead letters. Tombstones are skipped.
    """

    def __init__(
        self,
        work_dir: Folder,
        registry_df: DataFrame,
        initial: AvroType,
        sort_key: Sequence[str],
    ):
        self.rows = AppendTable(work_dir / "rows", sort_key)
        self.dead_letters = AppendTable(work_dir / "dead_letters")
        self._writers = AppendTable(work_dir / "writer_schemas")
        self._work = work_dir
        self._registry = registry_df
        self._initial = initial

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        non_tombstone_df = messages.filter(F.isnotnull("msg_value"))
        return start_batches(non_tombstone_df, self._load, self._work, interval)

    def read(self) -> DataFrame:
        """Read all rows using the merged schema."""
        writer_schemas = self._known_writers()
        fields, _ = self._widened(writer_schemas)
        null_columns = (
            table_column(F.lit(None).cast(f.type.spark_type), f) for f in fields
        )
        template_df = self._work.spark.createDataFrame([], _METADATA_SCHEMA).select(
            "*", *null_columns
        )
        df = self.rows.read(template_df.schema)
        for field in (field for field in fields if field.default_json):
            ids_missing_field = [
                w.schema_id
                for w in writer_schemas
                if field.name not in w.schema.field_names
            ]
            default = table_column(field_default(field), field)
            stored = F.col(field.column_name)
            value = F.when(
                F.col("schema_id").isin(ids_missing_field), default
            ).otherwise(stored)
            df = df.withColumn(field.column_name, value)
        return df

    def _load(self, messages: DataFrame, batch: int) -> None:
        registry, writer_schemas = (
            load_referenced_schemas(self._registry, messages),
            self._known_writers(),
        )
        if unknown_ids := [
            entry.schema_id for entry in registry.entries if entry not in writer_schemas
        ]:
            valid_df = decode_avro(messages, registry, self._initial).filter(
                F.isnull("reason")
            )
            new_ids_df = (
                valid_df.filter(F.col("schema_id").isin(unknown_ids))
                .select("schema_id")
                .distinct()
            )
            self._writers.append(
                self._registry.join(new_ids_df, "schema_id", "left_semi"), batch
            )
            writer_schemas = self._known_writers()

        fields, conflicting_ids = self._widened(writer_schemas)
        reader_schema = AvroType("record", fields=tuple(fields))
        conflict_reason = F.when(
            F.col("schema_id").isin(conflicting_ids), UNSUPPORTED_SCHEMA
        )
        decoded_df = decode_avro(messages, registry, reader_schema)
        decoded_df = clear_valid_raw_bytes(
            decoded_df.withColumn("reason", F.coalesce("reason", conflict_reason))
        )

        def append_rows(df: DataFrame, batch: int) -> None:
            columns = table_columns(F.col("record"), reader_schema)
            self.rows.append(df.select(*_METADATA_COLUMNS, *columns), batch)

        with_quarantine(self.dead_letters, append_rows)(decoded_df, batch)

    def _known_writers(self) -> list[RegisteredSchema]:
        """Return the writer schemas of successfully decoded messages, in first-seen order."""
        if not self._writers.batch_count():
            return []
        rows = self._writers.read_with_batch().collect()
        rows.sort(key=lambda row: (row.batch, row.schema_id))
        return [RegisteredSchema.of(row) for row in rows]

    def _widened(
        self, writer_schemas: list[RegisteredSchema]
    ) -> tuple[list[AvroField], list[int]]:
        """Return the merged table fields and the IDs of schemas that conflict with them."""
        columns, conflicting_ids = {
            field.column_name: field for field in self._initial.fields
        }, []
        for entry in writer_schemas:
            fields = entry.schema.fields
            merged = columns | {
                f.column_name: f for f in fields if f.column_name not in columns
            }
            compatibility_checks = (
                merged[f.column_name].name == f.name
                and is_lossless_conversion(merged[f.column_name].type, f.type)
                for f in fields
            )
            if all(compatibility_checks) and merged.keys().isdisjoint(
                _METADATA_COLUMNS
            ):
                columns = merged
            else:
                conflicting_ids.append(entry.schema_id)
        return list(columns.values()), conflicting_ids
