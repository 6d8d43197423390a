"""Propagate deletions to the request logs and to all job outputs derived from the catalog.

An output stores a table's rows as top-level columns, as a struct named after the table (as in change sets), or as
the JSON ``record`` of a quarantined account. Accounts are matched by fingerprint (``mark``) and other rows by key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.operators.lookups import semi_join, anti_join
from waymark.plans.marks import (
    CREDENTIAL_FIELDS,
    extract_fingerprints,
    get_account_fingerprints,
)
from waymark.runtime import materialize
from waymark.schemas import CATALOG
from waymark.sources.outputs import OutputTable


class ScrubError(RuntimeError):
    """Raised when a scrubbed output still contains the username or password hash of a deleted account."""


@dataclass(frozen=True)
class _Holder:
    """The location of a table's ``fields`` in an output row: nested in ``column``, or top-level if that is None."""

    fields: list[str]
    column: str | None = None

    @classmethod
    def of(cls, schema: StructType, table: str) -> "_Holder":
        if table in schema.names and isinstance(schema[table].dataType, StructType):
            return cls(schema[table].dataType.names, table)
        if table == "accounts" and {"table_name", "record"} <= set(schema.names):
            return cls(CATALOG[table].schema.names, "record")
        return cls(schema.names)

    @property
    def secrets(self) -> list[str]:
        return [name for name in self.fields if name in CREDENTIAL_FIELDS]

    def row(self) -> Column:
        if self.column == "record":
            return F.from_json("record", CATALOG["accounts"].schema)
        return F.col(self.column) if self.column else F.struct(*self.fields)

    def cleared(self, rows: DataFrame, condition: Column) -> DataFrame:
        """Set all credential fields to null in the rows that match ``condition``."""
        updates = dict.fromkeys(self.secrets, F.lit(None).cast("string"))
        if self.column:
            row = self.row()
            for name, null_value in updates.items():
                row = row.withField(name, null_value)
            updates = {
                self.column: (
                    F.to_json(row, {"timeZone": "UTC"})
                    if self.column == "record"
                    else row
                )
            }
        return rows.withColumns(
            {
                name: F.when(condition, updates[name]).otherwise(F.col(name))
                for name in updates
            }
        )


def stores_row_data(output: OutputTable, table: str) -> bool:
    """Return whether an output stores row data from ``table`` rather than just its keys."""
    layout = _Holder.of(output.schema, table)
    spec = CATALOG[table]
    return (
        bool(layout.secrets)
        if table == "accounts"
        else {spec.key, spec.required[0]} <= set(layout.fields)
    )


def unshared_identifiers(removed: DataFrame, remaining: DataFrame) -> DataFrame:
    """Materialize the distinct fingerprints of ``removed`` accounts that no ``remaining`` account shares.

    A username or id may have been reused by another account, whose rows must not be modified.
    """
    marks = removed.select("mark")
    return materialize(
        anti_join(
            marks,
            "mark",
            semi_join(get_account_fingerprints(remaining), "mark", marks).select(
                "mark"
            ),
        ).distinct()
    )


def find_keys_with_credentials(
    rows: DataFrame, marks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of rows that match a fingerprint in ``marks`` and have a username or password hash."""
    layout = _Holder.of(rows.schema, "accounts")
    row = layout.row()
    with_credentials = rows.filter(
        F.coalesce(*(row[name] for name in layout.secrets)).isNotNull()
    )
    fingerprints = with_credentials.select(
        *keys, F.explode_outer(extract_fingerprints(row, layout.fields)).alias("mark")
    )
    return (
        semi_join(fingerprints, "mark", marks.select("mark")).select(*keys).distinct()
    )


def parts_with_accounts(
    output: OutputTable, paths: Sequence[str], marks: DataFrame
) -> list[str]:
    """List the parts under ``paths`` that contain credentials of an account matching ``marks``."""
    return sorted(
        part
        for (part,) in find_keys_with_credentials(
            output.scan(paths), marks, ["_part"]
        ).collect()
    )


def parts_with_deleted_rows(
    output: OutputTable, paths: Sequence[str], table: str, remaining_keys: DataFrame
) -> list[str]:
    """List the parts under ``paths`` that contain a row of ``table`` whose key is not in ``remaining_keys``."""
    key = _Holder.of(output.schema, table).row()[CATALOG[table].key].alias("key")
    deleted = anti_join(
        output.scan(paths).select("_part", key).dropna(), "key", remaining_keys
    )
    return sorted(part for (part,) in deleted.select("_part").distinct().collect())


def verify(name: str, rows: DataFrame, marks: DataFrame) -> None:
    """Raise ``ScrubError`` if ``rows`` contains credentials of an account matching ``marks``."""
    if not find_keys_with_credentials(rows, marks, rows.columns[:1]).isEmpty():
        raise ScrubError(
            f"{name} still holds usernames or password hashes of removed accounts."
        )


def scrub_output(
    output: OutputTable, paths: Sequence[str], marks: DataFrame
) -> tuple[int, list[str]]:
    """Replace the parts under ``paths`` that contain credentials matching ``marks`` with scrubbed, verified copies.

    Returns the number of rows scrubbed and all affected parts that still exist, none of which is read any longer.
    """
    matches = materialize(
        find_keys_with_credentials(output.scan(paths), marks, ["_part", "_place"])
    )
    counts = dict(matches.groupBy("_part").count().collect())
    parts = sorted(part for part in counts if part not in output.folder.replaced)
    if parts:
        affected = matches.select("_place", F.lit(True).alias("_is_concerned"))
        rows = output.scan([output.folder.path(part) for part in parts]).join(
            affected, "_place", "left"
        )
        scrubbed = _Holder.of(output.schema, "accounts").cleared(
            rows, F.col("_is_concerned")
        )
        verify(output.name, output.scan(output.replace_parts(parts, scrubbed)), marks)
    return sum(counts[part] for part in parts), sorted(counts)


def scrub_logs(
    logs: Mapping[str, DataFrame], removed: DataFrame
) -> dict[str, DataFrame]:
    """Deduplicate and scrub each request log, adding the matching accounts as a sorted ``removed_user_ids`` array.

    Requests that match a removed account by id, username or password hash have their username and hash set to null.
    """

    def scrub_log(log: DataFrame) -> DataFrame:
        layout = _Holder(log.columns)
        fingerprints = log.select(
            "request_id",
            F.explode_outer(extract_fingerprints(layout.row(), layout.fields)).alias(
                "mark"
            ),
        )
        user_ids = F.sort_array(F.collect_set("user_id")).alias("removed_user_ids")
        affected = materialize(
            fingerprints.join(removed, "mark").groupBy("request_id").agg(user_ids)
        )
        requests = log.dropDuplicates(["request_id"]).join(
            affected, "request_id", "left"
        )
        scrubbed = layout.cleared(requests, F.col("removed_user_ids").isNotNull())
        return scrubbed.withColumn(
            "removed_user_ids", F.coalesce("removed_user_ids", F.array())
        )

    return {name: scrub_log(log) for name, log in logs.items()}
