"""Batch creation and renaming of roles."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.columns import union_all
from waymark.operators.maintenance import Change, first_true_condition
from waymark.plans.names import insert_with_unique_name
from waymark.plans.patches import get_rejected_patches
from waymark.plans.replay.apply import build_replay_patch_edit
from waymark.plans.replay.decide import evaluate_requests
from waymark.plans.requests import any_null
from waymark.presets import DEFAULT_RUN_TIME
from waymark.sources.catalog import Catalog, build_insert_edit


def create_roles(catalog: Catalog, requests: DataFrame) -> Change:
    """Insert roles from (request_id, nom_role) rows, rejecting names that are null or already taken."""
    status = first_true_condition({"invalid": any_null("nom_role")})
    validated = requests.select("request_id", "nom_role", status.alias("status"))
    change = insert_with_unique_name(catalog, "roles", "nom_role", validated)
    return replace(change, outcome=change.outcome.select(*validated.columns, "role_id"))


def after_new_roles(
    catalog: Catalog, requests: DataFrame, plan: Callable[[Catalog, DataFrame], Change]
) -> Change:
    """Create the requested roles, then apply ``plan`` to the other requests, as one change with the plan's outcome."""
    is_create_role = F.col("kind") == "create_role"
    role_change = create_roles(catalog, requests.filter(is_create_role))
    insert_edit = build_insert_edit("roles", role_change.appended["roles"])
    change = plan(
        catalog.with_tables(roles=insert_edit.apply(catalog.with_stamps("roles"))),
        requests.filter(~is_create_role),
    )
    edits = dict(change.edits or {})
    edits["roles"] = (
        insert_edit.then(edits["roles"]) if "roles" in edits else insert_edit
    )
    return replace(
        change, edits=edits, rejects=union_all([role_change.rejects, change.rejects])
    )


def rename_roles(catalog: Catalog, requests: DataFrame) -> Change:
    """Apply "update_role" requests as if sequentially, so a name released by one can be reused by a later one."""
    # Roles have no timestamp columns, so the run time doesn't affect the result.
    evaluated = evaluate_requests(
        Catalog.of(requests.sparkSession, roles=catalog.with_stamps("roles")),
        requests,
        DEFAULT_RUN_TIME,
    )
    edit = build_replay_patch_edit(
        evaluated.filter(F.col("status") == "applied"), "roles", DEFAULT_RUN_TIME
    )
    outcome = evaluated.select(
        "request_id", "role_id", "nom_role", "status", "old_nom_role"
    )
    rejects = get_rejected_patches(evaluated, ["request_id"])
    return Change(
        {},
        outcome.replace("applied", "renamed", "status"),
        rejects,
        edits={"roles": edit},
    )
