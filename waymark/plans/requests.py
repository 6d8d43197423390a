"""Request log helpers and argument validation shared by all plans that apply requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import empty_as_null
from waymark.schemas import CATALOG

SITE_FIELDS = list(CATALOG["sites"].patchable)
USER_FIELDS = ["username", "role_id"]
STATE_FIELDS = ["password_hash", "anonymized", "deleted_at"]

# API requests are processed before admin requests. Request ids only define an order within a single log.
LOGS = ("api_requests", "admin_requests")


def get_distinct_requests(log: DataFrame, *kinds: str) -> DataFrame:
    """Return requests of the given kinds, deduplicating repeated deliveries."""
    return log.filter(F.col("kind").isin(*kinds)).dropDuplicates(["request_id", "kind"])


def as_user_patches(requests: DataFrame) -> DataFrame:
    """Convert an empty username and role id 0 to null, since both mean "no change" in an account update."""
    return requests.withColumns(
        {
            "username": empty_as_null("username"),
            "role_id": F.nullif(F.col("role_id"), F.lit(0)),
        }
    )


def as_site_values(requests: DataFrame) -> DataFrame:
    """Map site request arguments to the column names in ``SITE_FIELDS``."""
    return requests.withColumn("nom_site", F.col("nom"))


def all_null(*fields: str) -> Column:
    return F.least(F.lit(True), *(F.col(field).isNull() for field in fields))


def any_null(*fields: str) -> Column:
    return F.greatest(F.lit(False), *(F.col(field).isNull() for field in fields))


def sets_field(field: str) -> Column:
    """Check whether an account state change explicitly sets the field, even to null."""
    return F.array_contains("set_fields", field).eqNullSafe(True)


def clears_password() -> Column:
    return sets_field("password_hash") & F.col("password_hash").isNull()


def is_incomplete_itinerary() -> Column:
    """Check whether the name, the creator, a stop or a stop's field is null. An itinerary with no stops is valid."""
    has_incomplete_stop = F.exists(
        "stops", lambda stop: stop["site_id"].isNull() | stop["ordre_visite"].isNull()
    )
    return any_null("nom", "user_id") | has_incomplete_stop.eqNullSafe(True)


def has_duplicate_sites() -> Column:
    return (F.size(F.array_distinct("stops.site_id")) < F.size("stops")).eqNullSafe(
        True
    )


def reject_unknown_keys(
    requests: DataFrame, key: str, stored_keys: DataFrame
) -> DataFrame:
    """Return "not_found" rejects for requests whose ``key`` is null or missing from ``stored_keys``."""
    unmatched = requests.join(stored_keys, key, "left_anti")
    return unmatched.select("request_id", "kind", F.lit("not_found").alias("reason"))
