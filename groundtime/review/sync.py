"""Apply edits to the stored tables.

New ids are derived from natural keys, so a link can reference a code created in the same batch. The tables
therefore have no ordering dependencies and can be computed in parallel from a single snapshot.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from groundtime.functions.identifiers import generate_record_id
from groundtime.functions.records import to_sparse_json
from groundtime.functions.text import plain_text
from groundtime.operators import changes
from groundtime.operators.bloom import split_by_bloom_filter
from groundtime.operators.changes import DELETED, INSERTED, KEPT
from groundtime.operators.joins import lookup_join
from groundtime.operators.ordered import keep_first
from groundtime.operators.shaping import conform_to_schema
from groundtime.review.edits import Edits
from groundtime.review.replay import NetEdits
from groundtime.runtime.scratch import materialize, materialize_all
from groundtime.schemas import RICH_TEXT_FIELDS, SCHEMAS, SUPPLIER, WRITABLE_FIELDS
from groundtime.sources.tables import Tables


class Entity(NamedTuple):
    """Table name and key metadata for a record type that a review can change."""

    table: str
    id_column: str
    id_prefix: str
    natural_key: tuple[str, ...]


ENTITIES = {
    "event": Entity("downtime_events", "event_id", "EV", ("event_id",)),
    "fail_code": Entity("fail_codes", "fail_code_id", "FC", ("name",)),
    "supplier": Entity("suppliers", "supplier_id", "SU", ("name",)),
    "root_code": Entity("root_codes", "root_code_id", "RC", ("name",)),
    "fail_link": Entity("event_fail_codes", "link_id", "LF", ("event_id", "name")),
    "root_link": Entity("event_root_codes", "link_id", "LR", ("event_id", "name")),
    "removal": Entity("part_removals", "removal_id", "PR", ("event_id", "name")),
}


def values_to_write(
    patch: Column, replayed: bool = False, fields: Sequence[str] = WRITABLE_FIELDS
) -> dict[str, Column]:
    """Return per-field update expressions for a patch joined to its stored event. Null leaves a field unchanged.

    The sheet exports rich text without markup, so a value equal to that plain text is not treated as an edit.
    In a ``replayed`` patch, this rule does not apply to fields ``rewritten`` by an earlier upload.
    """
    values = {name: patch[name] for name in fields}
    for name in values.keys() & RICH_TEXT_FIELDS:
        is_edited = values[name] != plain_text(name)
        if replayed:
            is_edited |= array_contains(patch["rewritten"], name)
        values[name] = when(is_edited, values[name])
    return values


def stored_id(entity: str) -> Column:
    """Return the record's id before the change, or null for an inserted record."""
    return when(col("action") != INSERTED, col(ENTITIES[entity].id_column))


class Sync:
    """Compute the result of applying ``edits`` to the stored ``tables`` for the target store ``version``."""

    def __init__(self, edits: Edits | NetEdits, tables: Tables, version: int):
        self.fields = edits.fields
        self._edits = edits
        self._tables = tables
        self._version = version

    def stored(self, entity: str) -> DataFrame:
        """Return an entity's records before the edits. Suppliers include those found only nested in a root code."""
        records = self._tables(ENTITIES[entity].table)
        if entity != "supplier":
            return records
        suppliers = records.unionByName(
            self.stored("root_code").select("supplier.*")
        ).filter(isnotnull("name"))
        return keep_first(suppliers, ["name"], [isnull("supplier_id"), "supplier_id"])

    def outcome(self, entity: str) -> DataFrame:
        """Return an entity's existing and new records with the edits applied, each tagged with its ``action``.

        Events, codes and suppliers are never deleted. Links and removals are reconciled with the sheet for
        the events it contains.
        """
        match entity:
            case "event":
                patches = self._edits.patches
                get_updates = partial(
                    values_to_write,
                    replayed="rewritten" in patches.columns,
                    fields=self.fields,
                )
                # Event rows are wide, so skip the join for those the Bloom filter rules out.
                candidates, unmatched = split_by_bloom_filter(
                    self.stored(entity), patches, ["event_id"]
                )
                patched = changes.patch_by_id(
                    candidates, patches, "event_id", get_updates
                )
                return patched.unionByName(unmatched.withColumn("action", lit(KEPT)))
            case "fail_code":
                records = changes.upsert_by_key(
                    self.stored(entity), self._edits.fail_codes, "name"
                )
            case "supplier":
                records = changes.upsert_by_key(
                    self.stored(entity), self._edits.suppliers, "name"
                )
            case "root_code":
                records = self._root_codes()
            case "fail_link":
                records = self._links(entity, "fail_code", self._edits.fail_links)
            case "root_link":
                records = self._links(entity, "root_code", self._edits.root_links)
            case "removal":
                records = self._children(
                    self.stored(entity), self._edits.removals, "removal_id"
                )
            case _:
                raise ValueError(f"Unknown entity: {entity}.")
        return self._with_new_ids(records, entity)

    def delta(self, entities: Iterable[str] = ENTITIES) -> "Delta":
        """Materialize the changed records of all ``entities`` concurrently."""
        return Delta(
            materialize_all(
                (name, self.outcome(name).filter(col("action") != KEPT))
                for name in entities
            )
        )

    def _with_new_ids(self, records: DataFrame, entity: str) -> DataFrame:
        """Generate ids for inserted rows where the entity's id column is null."""
        _, id_column, prefix, natural_key = ENTITIES[entity]
        new_id = when(
            col("action") == INSERTED,
            generate_record_id(prefix, self._version, *natural_key),
        )
        return records.withColumn(id_column, coalesce(id_column, new_id))

    @cached_property
    def reviewed_events(self) -> DataFrame:
        """The ids of the stored events referenced by the edits."""
        return materialize(
            self.stored("event")
            .select("event_id")
            .join(self._edits.event_ids, "event_id", "left_semi")
        )

    def _children(
        self, stored: DataFrame, edits: DataFrame, child_id: str
    ) -> DataFrame:
        return changes.reconcile_children(
            stored, edits, self.reviewed_events, "event_id", "name", child_id
        )

    def _root_codes(self) -> DataFrame:
        """Upsert root codes, updating their ATA chapter, ``supplier_name`` and nested supplier."""
        stored = self.stored("root_code").withColumn(
            "supplier_name", col("supplier.name")
        )
        codes = changes.upsert_by_key(stored, self._edits.root_codes, "name")
        suppliers = (
            self.outcome("supplier")
            .select("name", struct(SUPPLIER.names))
            .toDF("supplier_name", "named")
        )
        supplier = when(
            equal_null("supplier_name", "supplier.name"), col("supplier")
        ).otherwise(col("named"))
        joined = lookup_join(
            codes, suppliers, ["supplier_name"], spread_nulls_by=["name"]
        )
        return joined.withColumn("supplier", supplier).drop("named")

    def named_links(self, entity: str, code_entity: str) -> DataFrame:
        """Return the stored links with their code's ``name``, which is null if the code has no match."""
        code_id = ENTITIES[code_entity].id_column
        codes = self.stored(code_entity).select(code_id, "name")
        return lookup_join(
            self.stored(entity), codes, [code_id], spread_nulls_by=["link_id"]
        )

    def _links(self, entity: str, code_entity: str, desired: DataFrame) -> DataFrame:
        """Reconcile links and add each code's ``name``, id and ``stored_code_id`` (null for a new code)."""
        code_id = ENTITIES[code_entity].id_column
        stored = self.named_links(entity, code_entity)
        id_lookup = (
            self.stored(code_entity)
            .groupBy("name")
            .agg(F.min(code_id).alias("stored_code_id"))
        )
        links = lookup_join(
            self._children(stored, desired, "link_id"),
            id_lookup,
            ["name"],
            spread_nulls_by=["link_id"],
        )
        existing_id = coalesce(code_id, "stored_code_id")
        return self._with_new_ids(
            links.withColumns({code_id: existing_id, "stored_code_id": existing_id}),
            code_entity,
        )


class Delta:
    """The records that a ``Sync`` inserts, updates or deletes, by entity. It is usually far smaller than the store."""

    def __init__(self, changed: Mapping[str, DataFrame]):
        self.changed = changed

    def applied_to(self, entity: str, stored: DataFrame) -> DataFrame:
        """Apply the delta to an entity's ``stored`` records, which must include every record being changed."""
        changed = self.changed[entity]
        unchanged = stored.join(changed, ENTITIES[entity].id_column, "left_anti")
        return unchanged.unionByName(
            changed.filter(col("action") != DELETED).select(stored.columns)
        )

    def listing(self) -> DataFrame:
        """Return one row per change, with the affected record's stored id, event id and name."""
        by_entity = [self._listed(name, df) for name, df in self.changed.items()]
        all_changes = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), by_entity
        )
        return conform_to_schema(all_changes, SCHEMAS["review_changes"])

    def records(self, fields: Sequence[str] = WRITABLE_FIELDS) -> DataFrame:
        """Serialize each change as a sparse JSON ``record``. Events include ``fields``; deletes include only the id."""
        return reduce(
            DataFrame.unionByName,
            [self._encoded(name, df, fields) for name, df in self.changed.items()],
        )

    @staticmethod
    def _listed(entity: str, df: DataFrame) -> DataFrame:
        record_id = stored_id(entity).alias("record_id")
        return df.select(
            lit(entity).alias("entity"),
            record_id,
            *ENTITIES[entity].natural_key,
            "action",
        )

    @staticmethod
    def _encoded(entity: str, df: DataFrame, fields: Sequence[str]) -> DataFrame:
        id_column = ENTITIES[entity].id_column
        columns = [
            name
            for name in SCHEMAS[ENTITIES[entity].table].names
            if name not in ("attributes", "supplier")
        ]
        if entity == "event":
            columns = [id_column, *fields]
        elif entity == "root_code":
            df, columns = df.withColumn("supplier_id", col("supplier.supplier_id")), [
                *columns,
                "supplier_id",
            ]
        full_json, id_json = (
            to_sparse_json(df.schema[name] for name in names)
            for names in (columns, [id_column])
        )
        record = when(col("action") == DELETED, id_json).otherwise(full_json)
        return df.select(lit(entity).alias("entity"), "action", record.alias("record"))
