"""Write request kinds, with stateless request normalization and validation."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark import presets
from waymark.functions.privacy import make_pseudonym
from waymark.functions.text import empty_as_null
from waymark.operators.maintenance import explicit_value
from waymark.plans.patches import get_matching_condition_names
from waymark.plans.requests import (
    SITE_FIELDS,
    STATE_FIELDS,
    clears_password,
    is_incomplete_itinerary,
    any_null,
    sets_field,
)
from waymark.schemas import CATALOG

# Target table for each request kind, grouped by operation.
INSERTS = {
    "register": "accounts",
    "create_user": "accounts",
    "create_role": "roles",
    "create_site": "sites",
    "create_itinerary": "itineraries",
}
PATCHES = {
    "update_user": "accounts",
    "delete_user": "accounts",
    "anonymize_user": "accounts",
    "set_account_state": "accounts",
    "update_role": "roles",
    "update_site": "sites",
    "update_itinerary": "itineraries",
}
DELETES = {
    "erase_user": "accounts",
    "delete_role": "roles",
    "delete_site": "sites",
    "delete_commune": "communes",
    "delete_itinerary": "itineraries",
}
TABLE_BY_KIND = INSERTS | PATCHES | DELETES | {"rekey_user": "accounts"}
WRITE_KINDS = tuple(TABLE_BY_KIND)

# Patch kinds that set ``updated_at``.
TIMESTAMPED_KINDS = (
    "update_user",
    "anonymize_user",
    "set_account_state",
    "update_site",
)


def is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def by_kind(values: Mapping[str, Column]) -> Column:
    """Return the value mapped to the request's kind, or null if there is none."""
    (kind, value), *remaining = values.items()
    case_expr = F.when(F.col("kind") == kind, value)
    for kind, value in remaining:
        case_expr = case_expr.when(F.col("kind") == kind, value)
    return case_expr


def _patch(as_of: datetime) -> dict[str, Column]:
    """Map each patchable catalog field to the value the request sets, or null if it doesn't set one."""
    state_values = {
        name: F.when(
            is_kind("set_account_state") & sets_field(name), explicit_value(name)
        )
        for name in STATE_FIELDS
    }
    site_values = {name: F.col(name) for name in SITE_FIELDS} | {
        "nom_site": F.col("nom")
    }
    return {
        "username": F.when(is_kind("update_user", "anonymize_user"), F.col("username")),
        "role_id": F.when(is_kind("update_user"), F.col("role_id")),
        "password_hash": state_values["password_hash"],
        "anonymized": state_values["anonymized"].when(
            is_kind("anonymize_user"), explicit_value(F.lit(True))
        ),
        "deleted_at": state_values["deleted_at"].when(
            is_kind("delete_user"), explicit_value(F.lit(as_of))
        ),
        "nom_role": F.when(is_kind("update_role"), F.col("nom_role")),
        "nom_parcours": F.when(is_kind("update_itinerary"), F.col("nom")),
        **{
            name: F.when(is_kind("update_site"), value)
            for name, value in site_values.items()
        },
    }


def normalize_requests(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Resolve each request's effective username and role, and add ``table``, ``row_id`` and ``is_invalid``.

    The ``patch`` struct holds the values to set. For patch kinds, ``fields`` lists the provided field names.
    """
    username = by_kind(
        {
            "update_user": empty_as_null("username"),
            "anonymize_user": make_pseudonym("user_id"),
        }
    )
    role_id = by_kind(
        {
            "register": F.lit(presets.VISITOR_ROLE_ID),
            "update_user": F.nullif(F.col("role_id"), F.lit(0)),
        }
    )
    resolved_cols = {
        "username": username.otherwise(F.col("username")),
        "role_id": role_id.otherwise(F.col("role_id")),
    }
    invalid_conditions = {
        "register": any_null("username", "password_hash"),
        "create_user": any_null("username", "password_hash", "role_id"),
        "set_account_state": clears_password(),
        "rekey_user": any_null("new_user_id"),
        **dict.fromkeys(["create_role", "update_role"], any_null("nom_role")),
        "create_site": any_null("nom", "commune_id"),
        "create_itinerary": is_incomplete_itinerary(),
    }
    patch = _patch(as_of)
    row_ids = {
        kind: F.col(CATALOG[table].key)
        for kind, table in TABLE_BY_KIND.items()
        if kind not in INSERTS
    }
    return requests.withColumns(resolved_cols).withColumns(
        {
            "table": by_kind(
                {kind: F.lit(table) for kind, table in TABLE_BY_KIND.items()}
            ),
            "row_id": by_kind(row_ids),
            "is_invalid": by_kind(invalid_conditions),
            "stop_sites": by_kind({"create_itinerary": F.col("stops.site_id")}),
            "patch": F.struct(*(value.alias(name) for name, value in patch.items())),
            "fields": F.when(
                is_kind(*PATCHES),
                get_matching_condition_names(
                    {name: patch[name].isNotNull() for name in patch}
                ),
            ),
        }
    )
