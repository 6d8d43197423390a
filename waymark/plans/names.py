"""Enforce unique name constraints across a batch of requests."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.operators.lookups import aggregate_per_key
from waymark.operators.maintenance import (
    Change,
    assign_ids,
    first_true_condition,
    select_rejected,
)
from waymark.schemas import CATALOG
from waymark.sources.catalog import Catalog

RejectionRules = Mapping[str, Column] | None


def resolve_name_conflicts(
    requests: DataFrame,
    name_col: str,
    requester_col: str,
    existing_names: DataFrame,
    success_status: str,
    secondary_rules: RejectionRules = None,
) -> DataFrame:
    """Set ``status`` on requests that have none yet, using "taken" if the name belongs to another owner.

    ``existing_names`` contains (name, owner) pairs. An available name goes to the earliest eligible request.
    Requests rejected by ``secondary_rules`` cannot reserve a name, but "taken" has precedence over those rules
    if the name is already taken at that point in request order.
    """
    secondary_rules = secondary_rules or {}
    existing = existing_names.toDF(name_col, "holder").withColumn(
        "request_id", F.lit(None).cast("long")
    )
    eligible = requests.filter(
        F.least(
            F.lit(True),
            F.col("status").isNull(),
            *(~condition for condition in secondary_rules.values())
        )
    )
    eligible = eligible.select(
        name_col, F.col(requester_col).alias("holder"), "request_id"
    )
    owners = aggregate_per_key(
        existing.unionByName(eligible),
        [name_col],
        F.min(F.struct("request_id", "holder")).alias("owner"),
    )
    is_owned = F.col("owner").isNotNull() & ~(
        F.col("owner.request_id") > F.col("request_id")
    ).eqNullSafe(True)
    is_taken = is_owned & ~F.col("owner.holder").eqNullSafe(F.col(requester_col))
    status = F.coalesce(
        "status",
        first_true_condition({"taken": is_taken, **secondary_rules}, success_status),
    )
    return (
        requests.join(owners, name_col, "left")
        .withColumn("status", status)
        .drop("owner")
    )


def insert_with_unique_name(
    catalog: Catalog,
    table: str,
    name_col: str,
    requests: DataFrame,
    secondary_rules: RejectionRules = None,
) -> Change:
    """Insert the pending requests whose ``name_col`` value is not taken, assigning ids in request order."""
    existing_names = catalog.part_with(
        table, name_col, requests.select(name_col)
    ).select(name_col, F.lit(None).cast("long"))
    is_created = F.col("status") == "created"
    results = resolve_name_conflicts(
        requests, name_col, "request_id", existing_names, "created", secondary_rules
    )
    results = assign_ids(
        results, CATALOG[table].key, catalog.last_id(table), ["request_id"], is_created
    )
    rejects = select_rejected(results, "created", ["request_id"])
    return Change({}, results, rejects, appended={table: results.filter(is_created)})
