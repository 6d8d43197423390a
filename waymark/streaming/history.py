"""Apply out-of-order patches from a stream, with an audit trail of the request that set each value.

Patches are validated only against the initial snapshot of the tables. Username conflicts are resolved in favour
of the earliest request, so a late-arriving request can displace a newer one, which is then rolled back entirely.
The stream therefore stores all valid patches, and each micro-batch recomputes the affected rows from their
original values. This makes batch replays idempotent, regardless of which tables were already written.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from waymark.operators.columns import conform_to_schema, union_all
from waymark.operators.lookups import aggregate_per_key
from waymark.operators.maintenance import apply_patches, explicit_value
from waymark.operators.ordering import with_position
from waymark.plans import accounts, itineraries, sites
from waymark.plans.patches import get_matching_condition_names
from waymark.plans.requests import STATE_FIELDS
from waymark.runtime import (
    concurrently,
    materialize,
    materialized_batch,
    temporary_tables,
)
from waymark.schemas import CATALOG, BOOLEAN, LONG, DOUBLE, STRING, TIMESTAMP, struct_of
from waymark.sources.catalog import Catalog
from waymark.streaming.tables import (
    AVAILABLE_NOW,
    INITIAL_BATCH,
    KeyedTable,
    StreamingResult,
    StreamTable,
    Trigger,
    start_query,
)

# Maps each table to the request kinds that patch it and their validators.
_VALIDATORS: dict[str, dict[str, Callable[[Catalog, DataFrame], DataFrame]]] = {
    "accounts": {
        "update_user": accounts.assess_user_patches,
        "set_account_state": accounts.assess_state_patches,
    },
    "sites": {"update_site": sites.assess_site_patches},
    "itineraries": {"update_itinerary": itineraries.assess_renames},
}

_REQUEST_KEY = ["log", "request_id"]
_FIELD_KEY = ["table_name", "row_id", "column_name"]
_VALUE_KEY = {
    "table_name": STRING,
    "row_id": LONG,
    "column_name": STRING,
    "request_id": LONG,
}
HISTORY_SCHEMA = struct_of(
    **_VALUE_KEY, version=LONG, superseded_by=LONG, changed=BOOLEAN
)
LATE_VALUES_SCHEMA = struct_of(**_VALUE_KEY, newest_request_id=LONG)
REJECTS_SCHEMA = struct_of(log=STRING, request_id=LONG, reason=STRING)
_USERNAME_CLAIMS_SCHEMA = struct_of(
    username=STRING, request_id=LONG, user_id=LONG, landed_in=LONG
)


def _to_comparable_struct(value: Column, data_type: DataType) -> Column:
    """Wrap a value in a struct whose type is the same for all catalog fields."""
    values_by_type = {
        dtype: F.lit(None).cast(dtype)
        for dtype in (STRING, LONG, DOUBLE, BOOLEAN, TIMESTAMP)
    } | {data_type: value}
    return F.struct(
        *(column.alias(dtype.typeName()) for dtype, column in values_by_type.items())
    )


class _BatchPatchResult(NamedTuple):
    """All valid patch values for a batch's affected rows, and each request's rejection ``reason`` (null if accepted)."""

    values: DataFrame
    verdicts: DataFrame


class _PatchedTable:
    """A catalog table's initial snapshot, its valid patches, and its current patched state."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        catalog: Catalog,
        as_of: datetime,
    ):
        self.name = name
        self.table = CATALOG[name]
        self.catalog = catalog
        key = CATALOG[name].key
        self.updated_at = None if name == "itineraries" else as_of
        self.types = {
            field: self.table.schema[field].dataType for field in self.table.patchable
        }
        column_types = {key: LONG, **self.types}
        patch_schema = struct_of(
            **column_types,
            log=STRING,
            request_id=LONG,
            landed_in=LONG,
            fields=ArrayType(STRING),
        )
        self.original = KeyedTable(
            spark, f"{folder}/{name}_original", self.table.schema, [key], key
        )
        self.patches = KeyedTable(
            spark, f"{folder}/{name}_patches", patch_schema, [key, *_REQUEST_KEY], key
        )
        self.current = KeyedTable(spark, f"{folder}/{name}", self.table.schema, [key])

    def initial_rows(self) -> dict[KeyedTable, DataFrame]:
        return dict.fromkeys([self.original, self.current], self.catalog[self.name])

    def _affected(self, valid_patches: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys of the rows that a batch's valid patches may change."""
        return valid_patches.select(self.table.key)

    def _judged(self, patches: DataFrame) -> DataFrame:
        """Add a rejection ``reason`` for conflicts between valid patches, or null if there is none."""
        return patches.withColumn("reason", F.lit(None).cast("string"))

    def _assess(self, requests: DataFrame, batch_id: int) -> DataFrame:
        table_requests = requests.filter(F.col("kind").isin(*_VALIDATORS[self.name]))
        catalog = self.catalog.with_tables(
            **{self.name: self.original.lookup(table_requests)}
        )
        validators = _VALIDATORS[self.name].items()
        validated = union_all(
            validate(catalog, table_requests.filter(F.col("kind") == kind))
            for kind, validate in validators
        )
        patched_fields = get_matching_condition_names(
            {field: F.col(field).isNotNull() for field in self.types}
        )
        unwrapped_values = {
            field: F.col(field)["explicit"]
            for field in self.types
            if field in STATE_FIELDS
        }
        annotated = validated.withColumns(
            {"fields": patched_fields, "landed_in": F.lit(batch_id), **unwrapped_values}
        )
        return materialize(annotated.dropDuplicates(_REQUEST_KEY))

    def absorb(self, requests: DataFrame, batch_id: int) -> _BatchPatchResult:
        key = self.table.key
        validated = self._assess(requests, batch_id)
        valid_patches = conform_to_schema(
            validated.filter(F.col("status").isNull()), self.patches.schema
        )
        affected_keys = self._affected(valid_patches, batch_id)
        prior_patches = self.patches.lookup(affected_keys).filter(
            F.col("landed_in") < batch_id
        )
        new_patches = self.patches.upsert(
            valid_patches.join(prior_patches, _REQUEST_KEY, "left_anti"), batch_id
        )
        resolved_patches = self._judged(
            materialize(prior_patches.unionByName(new_patches))
        )

        original_rows = self.original.lookup(affected_keys)
        patch_values = {
            field: F.when(F.array_contains("fields", field), explicit_value(field))
            for field in self.types
        }
        accepted_patches = resolved_patches.filter(
            F.col("reason").isNull()
        ).withColumns(patch_values)
        self.current.upsert(
            apply_patches(
                original_rows,
                key,
                accepted_patches,
                list(patch_values),
                stamp=self.updated_at,
            ),
            batch_id,
        )

        invalid_requests = validated.dropna(subset="status").select(
            *_REQUEST_KEY, "status"
        )
        return _BatchPatchResult(
            self._values(resolved_patches, original_rows),
            resolved_patches.select(*_REQUEST_KEY, "reason").union(invalid_requests),
        )

    def _values(
        self, resolved_patches: DataFrame, original_rows: DataFrame
    ) -> DataFrame:
        """Unpivot to one row per patch and patched field, with the new ``value`` and the row's ``original`` value."""
        key = self.table.key
        field_structs = (
            F.struct(
                F.lit(field).alias("column_name"),
                _to_comparable_struct(F.col(field), data_type).alias("value"),
                _to_comparable_struct(F.col("row")[field], data_type).alias("original"),
            )
            for field, data_type in self.types.items()
        )
        joined = resolved_patches.join(
            original_rows.select(key, F.struct(*self.types).alias("row")), key
        )
        id_cols = F.lit(self.name).alias("table_name"), F.col(key).alias("row_id")
        unpivoted = joined.select(
            *id_cols,
            "request_id",
            "landed_in",
            "reason",
            "fields",
            F.inline(F.array(*field_structs)),
        )
        return unpivoted.filter(F.array_contains("fields", F.col("column_name"))).drop(
            "fields"
        )


class _PatchedAccounts(_PatchedTable):
    """Patched accounts with unique usernames. An existing owner takes precedence, then the earliest request."""

    def __init__(
        self, spark: SparkSession, folder: str, catalog: Catalog, as_of: datetime
    ):
        super().__init__(spark, folder, "accounts", catalog, as_of)
        self.claims = KeyedTable(
            spark,
            f"{folder}/username_claims",
            _USERNAME_CLAIMS_SCHEMA,
            _USERNAME_CLAIMS_SCHEMA.names[:3],
            "username",
        )

    def initial_rows(self) -> dict[KeyedTable, DataFrame]:
        initial_claims = self.catalog["accounts"].withColumn(
            "landed_in", F.lit(INITIAL_BATCH)
        )
        return super().initial_rows() | {self.claims: initial_claims}

    @staticmethod
    def _owners(claims: DataFrame) -> DataFrame:
        return aggregate_per_key(
            claims,
            ["username"],
            F.min(F.struct("request_id", "user_id"))["user_id"].alias("owner"),
        )

    def _affected(self, valid_patches: DataFrame, batch_id: int) -> DataFrame:
        new_claims = valid_patches.dropna(subset="username")
        previous_owners = self._owners(
            self.claims.lookup(new_claims).filter(F.col("landed_in") < batch_id)
        )
        self.claims.upsert(new_claims, batch_id)
        return materialize(
            valid_patches.select("user_id").union(previous_owners.select("owner"))
        )

    def _judged(self, patches: DataFrame) -> DataFrame:
        with_owner = patches.join(
            self._owners(self.claims.lookup(patches)), "username", "left"
        )
        return materialize(
            with_owner.withColumn(
                "reason", F.when(F.col("owner") != F.col("user_id"), "taken")
            )
        )


def _assign_versions(values: DataFrame, batch_id: int) -> DataFrame:
    """Add the ``HISTORY_SCHEMA`` columns and each field's ``newest_request_id`` from earlier batches.

    Ordering uses a range-partitioned sort, so a heavily patched row does not cause skew.
    """
    position = F.col("place")
    numbered = with_position(values, [*_FIELD_KEY, "request_id"], "place")
    latest_prior_id = F.max(
        F.when(F.col("landed_in") < batch_id, F.col("request_id"))
    ).alias("newest_request_id")
    previous_values = numbered.select(
        *_FIELD_KEY, (position + 1).alias("place"), F.col("value").alias("previous")
    )
    next_requests = numbered.select(
        *_FIELD_KEY,
        (position - 1).alias("place"),
        F.col("request_id").alias("superseded_by"),
    )
    joined = numbered.join(previous_values, [*_FIELD_KEY, "place"], "left").join(
        next_requests, [*_FIELD_KEY, "place"], "left"
    )
    return joined.join(
        aggregate_per_key(
            numbered, _FIELD_KEY, F.min(position).alias("first_place"), latest_prior_id
        ),
        _FIELD_KEY,
    ).withColumns(
        {
            "version": position - F.col("first_place") + 1,
            "changed": ~F.col("value").eqNullSafe(F.coalesce("previous", "original")),
        }
    )


def track_fields(
    requests: DataFrame,
    catalog: Catalog,
    folder: str,
    as_of: datetime,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingResult:
    """Maintain ``accounts``, ``sites``, ``itineraries`` and their ``history`` from a stream of requests.

    ``requests`` has the back-office log schema plus a ``log`` column. Requests are ordered by id, so all requests
    of one kind must come from the same log. Under ``folder``, ``rejects`` holds the currently rejected requests,
    and ``late_values`` holds each value that arrived after a newer one.
    Each micro-batch reads only the buckets of the affected rows and writes only those rows.
    """
    spark = requests.sparkSession
    tables = [_PatchedAccounts(spark, folder, catalog, as_of)]
    tables += [
        _PatchedTable(spark, folder, name, catalog, as_of)
        for name in ("sites", "itineraries")
    ]
    history = KeyedTable(spark, f"{folder}/history", HISTORY_SCHEMA, list(_VALUE_KEY))
    rejects = KeyedTable(spark, f"{folder}/rejects", REJECTS_SCHEMA, _REQUEST_KEY)
    late_values = StreamTable(spark, f"{folder}/late_values", LATE_VALUES_SCHEMA)
    initial_writes = {
        target.folder.root: partial(target.upsert, df, INITIAL_BATCH)
        for table in tables
        for target, df in table.initial_rows().items()
        if not target.has_batch(INITIAL_BATCH)
    }
    concurrently(spark, initial_writes)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized_batch(batch_df, spark) as batch_requests, temporary_tables():
            results = concurrently(
                spark,
                {
                    table.name: partial(table.absorb, batch_requests, batch_id)
                    for table in tables
                },
            )
            values, outcomes = map(union_all, zip(*results.values()))
            is_accepted = F.col("reason").isNull()
            versions = _assign_versions(values.filter(is_accepted), batch_id)
            is_late = (F.col("landed_in") == batch_id) & (
                F.col("request_id") < F.col("newest_request_id")
            )
            writes = {
                "history": partial(
                    history.upsert, versions, batch_id, values.filter(~is_accepted)
                ),
                "rejects": partial(
                    rejects.upsert,
                    outcomes.filter(~is_accepted),
                    batch_id,
                    outcomes.filter(is_accepted),
                ),
                "late_values": partial(
                    late_values.append, versions.filter(is_late), batch_id
                ),
            }
            concurrently(spark, writes)

    patches = requests.filter(
        F.col("kind").isin(
            *(kind for validators in _VALIDATORS.values() for kind in validators)
        )
    )
    return StreamingResult(
        [start_query(patches, process_batch, f"{folder}/checkpoint", trigger)],
        history.read,
    )
