"""Catalog listings and batch lookups. Each lookup reads only the table parts that it needs."""

from pyspark.sql import DataFrame, SparkSession

from waymark.plans import views
from waymark.plans.requests import get_distinct_requests
from waymark.plans.views import Audience
from waymark.workspace import Workspace


def public_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List active sites for the public, omitting coordinates and masking likely person names."""
    return views.public_sites(Workspace(spark, data_dir, output_dir).catalog)


def provider_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List active sites for privileged users, unmasked and with coordinates and provider."""
    return views.provider_sites(Workspace(spark, data_dir, output_dir).catalog)


def public_itineraries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every itinerary with its creator and its stops in order, without coordinates."""
    return views.itineraries(
        Workspace(spark, data_dir, output_dir).catalog, Audience.PUBLIC
    )


def _answer_itinerary_lookups(workspace: Workspace, audience: Audience) -> DataFrame:
    requests_df = get_distinct_requests(
        workspace.source("api_requests"), "get_itinerary"
    )
    ids_df = requests_df.select("parcours_id")
    itineraries_df = views.itineraries(
        views.filter_catalog_by_itineraries(workspace.catalog, ids_df), audience, ids_df
    )
    return views.lookup_by_key(requests_df, itineraries_df, "parcours_id")


def admin_itineraries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the requested itineraries in the admin view, with the coordinates of each stop."""
    return _answer_itinerary_lookups(
        Workspace(spark, data_dir, output_dir), Audience.PRIVILEGED
    )


def lookup_public_itineraries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the requested itineraries in the public view, without coordinates."""
    return _answer_itinerary_lookups(
        Workspace(spark, data_dir, output_dir), Audience.PUBLIC
    )


def itinerary_stop_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List all stops in visit order with their site, commune and department."""
    return views.stop_details(Workspace(spark, data_dir, output_dir).catalog)


def lookup_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the requested sites in the public listing."""
    workspace = Workspace(spark, data_dir, output_dir)
    requests_df = get_distinct_requests(workspace.source("api_requests"), "get_site")
    sites_df = views.public_sites(
        workspace.catalog.narrowed("sites", requests_df)
    ).select(
        "site_id",
        "nom_site",
        "description",
        "nom_commune",
        "nom_department",
        "localisation_approximative",
    )
    return views.lookup_by_key(requests_df, sites_df, "site_id")


def lookup_provider_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the requested sites in the provider view, unmasked and with coordinates."""
    workspace = Workspace(spark, data_dir, output_dir)
    requests_df = get_distinct_requests(workspace.source("api_requests"), "get_site")
    return views.lookup_by_key(
        requests_df,
        views.provider_sites(workspace.catalog.narrowed("sites", requests_df)),
        "site_id",
    )


def list_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List active accounts with their role, without password hashes."""
    return views.users(Workspace(spark, data_dir, output_dir).catalog)


def lookup_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the active account and role for every request that has a user ID."""
    workspace = Workspace(spark, data_dir, output_dir)
    requests_df = (
        workspace.source("api_requests").select("request_id", "user_id").distinct()
    )
    return views.lookup_by_key(
        requests_df,
        views.users(workspace.catalog.narrowed("accounts", requests_df)),
        "user_id",
    )


def lookup_logins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the account, role and stored password hash for each login attempt. Passwords are not verified."""
    workspace = Workspace(spark, data_dir, output_dir)
    requests_df = get_distinct_requests(workspace.source("api_requests"), "login")
    credentials_df = views.credentials(
        workspace.catalog.narrowed("accounts", requests_df, "username")
    )
    return views.lookup_by_key(requests_df, credentials_df, "username")


def list_communes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the communes with their department names."""
    return views.communes_with_department(
        Workspace(spark, data_dir, output_dir).catalog
    )


def list_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the roles and departments that clients offer as choices."""
    return views.dimensions(Workspace(spark, data_dir, output_dir).catalog)
