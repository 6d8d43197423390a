"""Audience-specific views of the catalog."""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import presets
from waymark.functions.privacy import mask_name
from waymark.operators.columns import live, select_renamed, union_tagged
from waymark.operators.lookups import semi_join, aggregate_per_key
from waymark.operators.maintenance import first_true_condition
from waymark.operators.ordering import with_group_position
from waymark.sources.catalog import Catalog

# Stops with a null visit order sort first.
VISIT_ORDER = ["ordre_visite", "site_id", "parcours_site_id"]


class Audience(Enum):
    """Reader access level. Only privileged readers see coordinates."""

    PUBLIC = "public"
    PRIVILEGED = "privileged"


def mask_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(("latitude", "longitude"), F.lit(None).cast("double"))
    )


def communes_with_department(catalog: Catalog) -> DataFrame:
    """Inner join communes to departments to add the French and Breton department names."""
    joined = catalog["communes"].join(catalog["departments"], "department_id")
    return joined.select(
        *catalog["communes"].columns, "nom_department", "nom_department_breton"
    )


def sites_with_commune_and_department(catalog: Catalog) -> DataFrame:
    """Inner join sites, including soft-deleted ones, to their commune and department."""
    # Join one dimension at a time: Spark knows the size of each, but would overestimate their join and shuffle sites.
    return (
        catalog["sites"]
        .join(catalog["communes"], "commune_id")
        .join(catalog["departments"], "department_id")
    )


def public_sites(catalog: Catalog) -> DataFrame:
    """Return active sites without coordinates, timestamps or provider, masking likely personal names."""
    prefix = first_true_condition(
        {
            presets.PUBLIC_PLACE_PREFIX: F.col("est_lieu"),
            presets.PUBLIC_ACTIVITY_PREFIX: F.col("est_activite"),
        },
        otherwise=presets.PUBLIC_SITE_PREFIX,
    )
    return mask_coordinates(live(sites_with_commune_and_department(catalog))).select(
        "site_id",
        mask_name("nom_site", prefix, "site_id", presets.PERSON_NAME_ASCII).alias(
            "nom_site"
        ),
        "est_activite",
        "est_lieu",
        "commune_id",
        "nom_commune",
        "nom_department",
        "nom_department_breton",
        "description",
        F.lit(None).cast("timestamp").alias("created_at"),
        F.when(F.col("est_lieu"), F.col("nom_commune")).alias(
            "localisation_approximative"
        ),
        "latitude",
        "longitude",
    )


def provider_sites(catalog: Catalog) -> DataFrame:
    """Return the same sites as ``public_sites``, without masking."""
    return live(sites_with_commune_and_department(catalog)).select(
        "site_id",
        "nom_site",
        "est_activite",
        "est_lieu",
        "description",
        "latitude",
        "longitude",
        "commune_id",
        "nom_commune",
        "nom_department",
        "nom_department_breton",
        "prestataire_id",
        "created_at",
        "updated_at",
    )


def filter_catalog_by_itineraries(catalog: Catalog, ids: DataFrame) -> Catalog:
    """Prune the catalog to the itineraries whose ``parcours_id`` is in ``ids`` and their stops, sites and creators."""
    catalog = catalog.narrowed("itineraries", ids).narrowed(
        "itinerary_stops", ids, "parcours_id"
    )
    creator_ids = semi_join(catalog["itineraries"], "parcours_id", ids).select(
        F.col("createur_id").alias("user_id")
    )
    return catalog.narrowed("sites", catalog["itinerary_stops"]).narrowed(
        "accounts", creator_ids
    )


def itineraries(
    catalog: Catalog,
    audience: Audience,
    ids: DataFrame | None = None,
    active_only: bool = False,
) -> DataFrame:
    """Return itineraries with their creator's name and an array of stops in visit order.

    ``ids`` restricts processing to the given itineraries. Soft-deleted itineraries, creators and sites are included
    unless ``active_only`` is set. Each itinerary must fit in a single row; use ``stop_details`` to avoid that limit.
    """
    filter_visible = live if active_only else (lambda df: df)
    headers, stops = filter_visible(catalog["itineraries"]), catalog["itinerary_stops"]
    if ids is not None:
        distinct_ids = aggregate_per_key(ids, ["parcours_id"])
        headers, stops = (
            semi_join(df, "parcours_id", distinct_ids) for df in (headers, stops)
        )
    stops = stops.join(
        filter_visible(sites_with_commune_and_department(catalog)), "site_id"
    )
    if audience is Audience.PUBLIC:
        stops = mask_coordinates(stops)
    sorted_stops = F.sort_array(
        F.collect_list(F.struct("ordre_visite", "site_id", "longitude", "latitude"))
    )
    routes = stops.groupBy("parcours_id").agg(sorted_stops.alias("route"))
    fields = ("site_id", "ordre_visite", "longitude", "latitude")
    sites = F.transform(
        "route", lambda stop: F.struct(*(stop[name].alias(name) for name in fields))
    )
    creators = select_renamed(
        filter_visible(catalog["accounts"]),
        {"user_id": "createur_id", "username": "createur_nom"},
    )
    joined = headers.join(creators, "createur_id").join(routes, "parcours_id", "left")
    return joined.select(
        "parcours_id",
        "nom_parcours",
        "createur_id",
        "createur_nom",
        F.coalesce(sites, F.array()).alias("sites"),
    )


def stop_details(catalog: Catalog) -> DataFrame:
    """Return one row per stop whose itinerary and site exist, ranked in visit order, with site details."""
    headers = catalog["itineraries"].select(
        "parcours_id", F.col("deleted_at").isNull().alias("is_active")
    )
    sites = sites_with_commune_and_department(catalog)
    # Sort only the key columns and join the descriptions afterwards.
    stops = semi_join(
        catalog["itinerary_stops"], "site_id", sites.select("site_id")
    ).join(headers, "parcours_id")
    ranked = with_group_position(stops, ["parcours_id"], VISIT_ORDER, "stop_rank")
    return ranked.join(sites, "site_id").select(
        "parcours_id",
        "site_id",
        "ordre_visite",
        F.col("stop_rank").cast("int"),
        (F.col("is_active") & F.col("deleted_at").isNull()).alias("is_active"),
        "nom_site",
        "est_activite",
        "est_lieu",
        "description",
        "latitude",
        "longitude",
        "nom_commune",
        "nom_commune_breton",
        "nom_department",
        "nom_department_breton",
    )


def users(catalog: Catalog) -> DataFrame:
    """Return active accounts with a known role, excluding password hashes."""
    return (
        live(catalog["accounts"])
        .join(catalog["roles"], "role_id")
        .select(
            "user_id",
            "username",
            "role_id",
            "nom_role",
            "anonymized",
            "created_at",
            "updated_at",
        )
    )


def credentials(catalog: Catalog) -> DataFrame:
    """Return the authentication fields for each account, including soft-deleted accounts."""
    accounts = catalog["accounts"].join(catalog["roles"], "role_id")
    return accounts.select(
        "user_id", "username", "password_hash", "nom_role", "deleted_at"
    )


def dimensions(catalog: Catalog) -> DataFrame:
    """Return the departments and roles that clients display as selectable options."""
    departments = catalog["departments"].toDF("member_id", "nom", "nom_breton")
    roles = catalog["roles"].toDF("member_id", "nom")
    return union_tagged("dimension", {"department": departments, "role": roles})


def roles_by_id(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Look up the role for each (request_id, role_id) row."""
    return lookup_by_key(requests, catalog["roles"], "role_id")


def lookup_by_key(requests: DataFrame, view: DataFrame, key: str) -> DataFrame:
    """Inner join requests to ``view`` on ``key``. Requests with a null or unmatched key return no rows."""
    return (
        requests.select("request_id", key)
        .join(view, key)
        .select("request_id", *view.columns)
    )
