"""Evaluate all requests in a log, where each outcome depends on the preceding requests.

Only the stored rows and counts referenced by a request are looked up. Free-text fields and coordinates don't
affect the outcome, so they are excluded from the evaluation passes.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from waymark.operators.columns import (
    empty_rows,
    ensure_columns,
    literal_rows,
    union_all,
)
from waymark.operators.folding import fact, get_fact_keys, record, fold_events
from waymark.operators.ordering import with_position
from waymark.plans.replay.kinds import (
    INSERTS,
    PATCHES,
    by_kind,
    is_kind,
    normalize_requests,
)
from waymark.plans.replay.rules import COUNTED_COLUMNS, decide_request
from waymark.plans.requests import LOGS
from waymark.runtime import concurrently, materialize_partitioned
from waymark.schemas import (
    CATALOG,
    BOOLEAN,
    LONG,
    SOURCE_SCHEMAS,
    REQUEST_STAMP_SCHEMA,
    STRING,
    set_by,
    struct_of,
)
from waymark.sources.catalog import Catalog

_ARGUMENT_COLUMNS = [
    "kind",
    "table",
    "row_id",
    "user_id",
    "new_user_id",
    "role_id",
    "commune_id",
    "username",
    "nom_role",
    "stop_sites",
    "fields",
]
_OUTCOME_SCHEMA = struct_of(
    kind=STRING,
    status=STRING,
    superseded=ArrayType(STRING),
    new_id=LONG,
    account=LONG,
    is_first_holder=BOOLEAN,
    old_nom_role=STRING,
)


def _last_ids(catalog: Catalog) -> list[tuple[str, int]]:
    return [
        (table, catalog.last_id(table)) for table in dict.fromkeys(INSERTS.values())
    ]


def _row_facts(catalog: Catalog, asked: DataFrame, name: str) -> DataFrame:
    table = CATALOG[name]
    df = catalog.near(
        name,
        get_fact_keys(asked, name).select(
            F.col("key").try_cast("long").alias(table.key)
        ),
    )
    stamps = F.struct(
        *(F.col(set_by(field)).alias(field) for field in table.patchable)
    ).alias("set_by")
    origins = [F.array(table.key).alias("origins")] if name == "accounts" else []
    return df.select(
        fact(name, table.key).alias("fact"),
        record(*COUNTED_COLUMNS[name], *origins, stamps).alias("text"),
    )


def _count_facts(
    catalog: Catalog, asked: DataFrame, name: str, column: str
) -> DataFrame:
    subject = COUNTED_COLUMNS[name][column]
    data_type = CATALOG[name].schema[column].dataType
    df = catalog.part_with(
        name,
        column,
        get_fact_keys(asked, subject).select(F.col("key").try_cast(data_type)),
    )
    return df.select(fact(subject, column).alias("fact"), F.lit(1).alias("total"))


def stored_facts(catalog: Catalog, asked: DataFrame) -> DataFrame:
    """Load facts from the catalog, covering at least each ``fact`` in ``asked``. Tables are only partially scanned."""
    lookups = {
        name: partial(_row_facts, catalog, asked, name) for name in COUNTED_COLUMNS
    }
    for name, subject_by_column in COUNTED_COLUMNS.items():
        lookups |= {
            subject: partial(_count_facts, catalog, asked, name, column)
            for column, subject in subject_by_column.items()
        }
    base_ids = literal_rows(
        asked.sparkSession, _last_ids(catalog), struct_of(table=STRING, peak=LONG)
    )
    fact_dfs = concurrently(asked.sparkSession, lookups).values()
    return union_all(
        [base_ids.select(fact("id_base", "table").alias("fact"), "peak"), *fact_dfs]
    )


def _build_event() -> Column:
    """Build the minimal event payload the rules need. Only patches compare stamps, so other kinds omit them."""
    stamp_cols = (
        F.when(is_kind(*PATCHES), F.col(name)).alias(name)
        for name in REQUEST_STAMP_SCHEMA.names
    )
    return record(
        *_ARGUMENT_COLUMNS,
        *stamp_cols,
        F.when(F.col("is_invalid"), True).alias("is_invalid")
    )


def _write_set() -> Column:
    """Return the fact keys of the rows and unique names that a request may claim, modify or release."""
    return F.array(
        F.concat("table", F.lit(":"), "row_id"),
        F.when(is_kind("rekey_user"), fact("accounts", "new_user_id")),
        F.when(
            is_kind("register", "create_user", "update_user", "anonymize_user"),
            fact("username", "username"),
        ),
        F.when(is_kind("create_role", "update_role"), fact("role_name", "nom_role")),
    )


def _read_set() -> Column:
    """Return the other fact keys a request may read. A rekey reads itinerary counts that could block a later erasure."""
    allocates_id = is_kind(*INSERTS, "rekey_user")
    count_facts = {
        "delete_role": fact("n_members", "role_id"),
        "delete_commune": fact("n_sites", "commune_id"),
        "rekey_user": fact("n_itineraries", "new_user_id"),
    }
    referenced_facts = F.array(
        F.when(
            is_kind("register", "create_user", "update_user"), fact("roles", "role_id")
        ),
        F.when(is_kind("create_site", "update_site"), fact("communes", "commune_id")),
        F.when(is_kind("create_site", "create_itinerary"), fact("accounts", "user_id")),
        F.when(is_kind("erase_user", "rekey_user"), fact("n_itineraries", "user_id")),
        F.when(allocates_id, fact("n_new", "table")),
        F.when(allocates_id, fact("id_base", "table")),
        by_kind(count_facts),
    )
    return F.concat(
        referenced_facts,
        F.transform(
            F.coalesce("stop_sites", F.array()), lambda site_id: fact("sites", site_id)
        ),
    )


def _depends_on_inserts(catalog: Catalog) -> Column:
    """Check whether a request inserts a row or targets an unallocated id, and so depends on all earlier inserts."""
    last_id = F.create_map(
        *(F.lit(item) for entry in _last_ids(catalog) for item in entry)
    )[F.col("table")]
    return is_kind(*INSERTS) | (F.col("row_id") > last_id)


def evaluate_requests(
    catalog: Catalog, requests: DataFrame, as_of: datetime
) -> DataFrame:
    """Evaluate distinct requests and return them materialized and normalized, with their log ``position`` and outcome.

    The outcome has the ``status``, the ``superseded`` fields, the ``new_id`` of any inserted row and the original id
    of the referenced ``account``. A rekey also reports whether the account is the first to hold its new id, and a
    role rename reports the previous name. The result is partitioned by ``kind`` to allow partition pruning.
    """
    spark = requests.sparkSession
    requests = union_all(
        [
            ensure_columns(requests, {"log": LOGS[0]}),
            empty_rows(spark, SOURCE_SCHEMAS["admin_requests"]),
        ]
    )
    sort_keys = [F.array_position(F.lit(list(LOGS)), F.col("log")), "request_id"]
    # Sorting evaluates its input twice, so add the derived columns afterwards. Keep them out of the final join too.
    tasks = {
        "log": partial(with_position, requests, sort_keys, "position"),
        "last_ids": partial(_last_ids, catalog),
    }
    numbered = concurrently(spark, tasks)["log"]

    normalized = normalize_requests(numbered, as_of).withColumn(
        "contested", _write_set()
    )
    fact_keys = F.concat("contested", _read_set()).alias("facts")
    dependency_keys = F.array_append(
        "contested", F.when(_depends_on_inserts(catalog), "new rows")
    ).alias("links")
    events = normalized.select(
        "position", _build_event().alias("event"), fact_keys, dependency_keys
    )
    outcomes = fold_events(
        events, partial(stored_facts, catalog), decide_request, _OUTCOME_SCHEMA
    )
    # Using kind as the first join key leaves the rows already sorted for the partitioned write.
    return normalize_requests(
        materialize_partitioned(numbered.join(outcomes, ["kind", "position"]), "kind"),
        as_of,
    )
