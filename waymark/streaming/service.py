"""Streaming queries over the service's request log, which may contain redelivered and late-arriving requests.

Late requests are never dropped, so there are no watermarks. Each function stores its tables and
checkpoint under ``folder``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark import presets
from waymark.operators.columns import live
from waymark.operators.lookups import flag_key_exists
from waymark.operators.maintenance import last_non_null, merge_values
from waymark.plans import views
from waymark.plans.requests import SITE_FIELDS, as_site_values, get_distinct_requests
from waymark.runtime import materialized_batch
from waymark.sources.catalog import Catalog
from waymark.streaming.tables import (
    AVAILABLE_NOW,
    INITIAL_BATCH,
    KeyedTable,
    StreamingResult,
    Trigger,
    start_query,
)


def publish_sites(
    log: DataFrame, catalog: Catalog, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingResult:
    """Incrementally apply site updates and deletions to the public site listing.

    The state holds the net change per site. Each micro-batch merges it into the affected sites and applies the
    public view, so unmasked data never reaches the ``listing`` table. Sites are looked up in ``private_sites``,
    a one-time bucketed copy of the live sites in ``catalog`` without their coordinates.
    """
    spark = log.sparkSession
    initial_listing = views.public_sites(catalog)
    listing = KeyedTable(
        spark, f"{folder}/listing", initial_listing.schema, ["site_id"]
    )
    if not listing.has_batch(INITIAL_BATCH):
        listing.upsert(initial_listing, INITIAL_BATCH)
    private_sites = KeyedTable(
        spark,
        f"{folder}/private_sites",
        catalog["sites"].schema,
        ["site_id"],
        "site_id",
    )
    if not private_sites.has_batch(INITIAL_BATCH):
        private_sites.upsert(
            live(catalog["sites"]).drop("latitude", "longitude", "prestataire_id"),
            INITIAL_BATCH,
        )

    is_deletion = F.col("kind") == "delete_site"
    requests = as_site_values(
        log.filter(F.col("kind").isin("update_site", "delete_site"))
    )
    requests = flag_key_exists(
        requests, "commune_id", catalog["communes"], "commune_id", "has_commune"
    )
    accepted = requests.filter(
        is_deletion | F.col("commune_id").isNull() | F.col("has_commune")
    )
    net_changes = accepted.groupBy("site_id").agg(
        *(last_non_null(field, "request_id") for field in SITE_FIELDS),
        F.bool_or(is_deletion).alias("is_removed"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized_batch(batch_df, spark) as changes:
            sites = merge_values(
                private_sites.lookup(changes),
                "site_id",
                changes.filter(~F.col("is_removed")),
                how="inner",
            )
            patched_catalog = Catalog.of(
                spark,
                sites=sites,
                communes=catalog["communes"],
                departments=catalog["departments"],
            )
            listing.upsert(
                views.public_sites(patched_catalog), batch_id, removed=changes
            )

    return StreamingResult(
        [start_query(net_changes, process_batch, f"{folder}/checkpoint", trigger)],
        listing.read,
    )


def _count_and_time_range_aggs(count_as: str) -> list[Column]:
    return [
        F.count("*").alias(count_as),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    ]


def count_requests(
    log: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingResult:
    """Maintain the count of distinct requests per UTC hour and kind."""
    requests = log.select("request_id", "kind", "requested_at").dropDuplicates(
        ["request_id"]
    )
    hourly = requests.groupBy(F.window("requested_at", "1 hour"), "kind").agg(
        *_count_and_time_range_aggs("n_requests")
    )
    counts = hourly.select(
        F.col("window.start").alias("hour_start"), *hourly.columns[1:]
    )
    table = KeyedTable(
        log.sparkSession, f"{folder}/counts", counts.schema, ["hour_start", "kind"]
    )
    return StreamingResult(
        [start_query(counts, table.upsert, f"{folder}/checkpoint", trigger)], table.read
    )


def _sessionize_slots(slots: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each username's time slots into sessions. The window holds one row per slot, not per attempt."""
    user_window = Window.partitionBy("username").orderBy("first_at")
    idle_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(user_window)
    )
    flagged = slots.withColumn(
        "starts_burst", idle_micros > gap // timedelta(microseconds=1)
    )
    with_session_id = flagged.withColumn(
        "burst", F.count_if("starts_burst").over(user_window)
    )
    sessions = with_session_id.groupBy("username", "burst").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_attempts").alias("n_attempts"),
    )
    return sessions.drop("burst")


def _filter_spans_within_gap(
    spans: DataFrame, reference_spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the spans within ``gap`` of the overall time range of ``reference_spans`` for the same username."""
    time_ranges = reference_spans.groupBy(F.col("username").alias("name")).agg(
        (F.min("first_at") - F.lit(gap)).alias("since"),
        (F.max("last_at") + F.lit(gap)).alias("until"),
    )
    return spans.join(
        time_ranges,
        F.expr("username = name AND last_at >= since AND first_at <= until"),
        "left_semi",
    )


def detect_login_bursts(
    log: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    gap: timedelta = presets.LOGIN_BURST_GAP,
    max_attempts: int = presets.MAX_LOGIN_ATTEMPTS,
) -> StreamingResult:
    """Detect sessions of more than ``max_attempts`` logins per username, split on inactivity longer than ``gap``.

    A session window would shuffle all attempts on an attacked username to one task. To avoid that skew, attempts
    are pre-aggregated into tumbling windows (slots) of length ``gap``, which can never span two sessions. Each
    micro-batch then recomputes the sessions around its updated slots, so a late attempt can merge two bursts.
    """
    spark = log.sparkSession
    logins = get_distinct_requests(log.dropna(subset="username"), "login")
    slot_window = F.window(
        "requested_at", f"{gap // timedelta(microseconds=1)} microseconds"
    )
    slot_counts = logins.groupBy("username", slot_window).agg(
        *_count_and_time_range_aggs("n_attempts")
    )
    slots = KeyedTable(
        spark, f"{folder}/slots", slot_counts.schema, ["username", "window"], "username"
    )
    sessions = KeyedTable(
        spark,
        f"{folder}/runs",
        _sessionize_slots(slots.read(), gap).schema,
        ["username", "first_at"],
        "username",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_slots = slots.upsert(batch_df, batch_id).drop("window")
        stale_sessions = _filter_spans_within_gap(
            sessions.lookup(updated_slots), updated_slots, gap
        )
        new_sessions = _sessionize_slots(
            _filter_spans_within_gap(
                slots.lookup(updated_slots),
                updated_slots.unionByName(stale_sessions),
                timedelta(0),
            ),
            gap,
        )
        sessions.upsert(new_sessions, batch_id, removed=stale_sessions)

    def read_bursts() -> DataFrame:
        return sessions.read().filter(F.col("n_attempts") > max_attempts)

    return StreamingResult(
        [start_query(slot_counts, process_batch, f"{folder}/checkpoint", trigger)],
        read_bursts,
    )
