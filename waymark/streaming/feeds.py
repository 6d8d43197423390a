"""Streaming ingestion of the source feeds.

Duplicates and stale versions must be detected no matter how late they arrive, so there are no watermarks and
the state holds one row per key. Every aggregate is a min, max or sum, so results are independent of arrival
order and micro-batch boundaries. Each function stores its tables and checkpoints under ``folder``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.parsing import parse_instant
from waymark.functions.text import has_text
from waymark.operators.columns import strip_columns
from waymark.plans import cleaning, extraction, staging
from waymark.runtime import concurrently, materialized_batch
from waymark.streaming.tables import (
    AVAILABLE_NOW,
    KeyedTable,
    StreamingResult,
    StreamTable,
    Trigger,
    start_query,
)

_RECORD_CATEGORIES = ("empty", "padded", "complete", "quarantined")


def _count_records_by_file(split: DataFrame) -> DataFrame:
    category = F.col("shape")
    counts = (
        F.count_if(category == name).alias(f"n_{name}") for name in _RECORD_CATEGORIES
    )
    return split.groupBy("file_name").agg(
        F.count_if(category != "header").alias("n_lines"), *counts
    )


def ingest_deliveries(
    lines: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingResult:
    """Append valid records to ``records`` and overlong ones to ``quarantine``. The result has per-file counts."""
    spark = lines.sparkSession
    parsed_lines = extraction.split_lines(lines)
    transforms = {
        "records": extraction.activity_records,
        "quarantine": extraction.quarantined_lines,
        "tallies": _count_records_by_file,
    }
    tables = {
        name: StreamTable(spark, f"{folder}/{name}", transform(parsed_lines).schema)
        for name, transform in transforms.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized_batch(batch_df, spark) as parsed:
            writes = {
                name: partial(tables[name].append, transform(parsed), batch_id)
                for name, transform in transforms.items()
            }
            concurrently(spark, writes)

    def read_file_counts() -> DataFrame:
        counts = tables["tallies"].read()
        return counts.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in counts.columns[1:])
        )

    return StreamingResult(
        [start_query(parsed_lines, process_batch, f"{folder}/checkpoint", trigger)],
        read_file_counts,
    )


def dedupe_pois(
    feed: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingResult:
    """Deduplicate points of interest, keeping the first row and an occurrence count for each."""
    keyed_pois = cleaning.with_poi_identity(staging.cast_pois(feed))
    pois = keyed_pois.groupBy(*cleaning.POI_IDENTITY).agg(
        F.min(F.struct("row_pos", "description")).alias("first"),
        F.count("*").alias("n_seen"),
    )
    pois = pois.select(
        "first.row_pos", *cleaning.POI_IDENTITY, "first.description", "n_seen"
    )
    table = KeyedTable(
        feed.sparkSession, f"{folder}/pois", pois.schema, cleaning.POI_IDENTITY
    )
    return StreamingResult(
        [start_query(pois, table.upsert, f"{folder}/checkpoint", trigger)], table.read
    )


def upsert_activities(
    feed: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingResult:
    """Upsert the latest version of each activity. Rows missing a name or code are written to ``quarantine``."""
    spark = feed.sparkSession
    key_cols = ["nom_site", "code_insee"]
    has_key = has_text("nom_site") & has_text("code_insee")

    version = F.struct(
        parse_instant("updated_at").alias("updated_at"),
        "row_pos",
        "nom_commune",
        "description",
    )
    latest = strip_columns(feed.filter(has_key), key_cols).groupBy(*key_cols)
    latest = latest.agg(
        F.max(version).alias("newest"), F.count("*").alias("n_versions")
    ).select(
        *key_cols,
        "newest.row_pos",
        "newest.updated_at",
        "newest.nom_commune",
        "newest.description",
        "n_versions",
    )
    rejects = feed.filter(~has_key).withColumn("reason", F.lit("missing_name_or_code"))

    table = KeyedTable(spark, f"{folder}/activities", latest.schema, key_cols)
    quarantine = StreamTable(spark, f"{folder}/quarantine", rejects.schema)
    queries = [
        start_query(latest, table.upsert, f"{folder}/checkpoint", trigger),
        start_query(
            rejects, quarantine.append, f"{folder}/quarantine_checkpoint", trigger
        ),
    ]
    return StreamingResult(queries, table.read)


def _explode_listed_codes(listings: DataFrame) -> DataFrame:
    return listings.select(F.explode("codes").alias("code_insee"), "url", "fetched_at")


def _aggregate_labelled_codes(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("code_insee").agg(
        F.count("*").alias("n_urls"), F.max("fetched_at").alias("last_seen_at")
    )


def refresh_labels(
    fetches: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingResult:
    """Maintain the set of codes listed in the latest valid response of any URL.

    Each micro-batch re-aggregates only the codes that its URLs currently list or previously listed.
    """
    spark = fetches.sparkSession
    latest = F.max(F.struct("fetched_at", "fetch_id", "codes")).alias("latest")
    latest_per_url = (
        extraction.label_listings(fetches)
        .groupBy("url")
        .agg(latest)
        .select("url", "latest.*")
    )
    listings = KeyedTable(
        spark, f"{folder}/listings", latest_per_url.schema, ["url"], "url"
    )
    mentions = KeyedTable(
        spark,
        f"{folder}/mentions",
        _explode_listed_codes(latest_per_url).schema,
        ["code_insee", "url"],
        "code_insee",
    )
    labels = KeyedTable(
        spark,
        f"{folder}/labels",
        _aggregate_labelled_codes(mentions.read()).schema,
        ["code_insee"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized_batch(batch_df, spark) as changed_listings:
            old_mentions = _explode_listed_codes(listings.lookup(changed_listings))
            new_mentions = _explode_listed_codes(changed_listings)
            mentions.upsert(new_mentions, batch_id, removed=old_mentions)
            affected_codes = (
                old_mentions.union(new_mentions).select("code_insee").distinct()
            )
            labels.upsert(
                _aggregate_labelled_codes(mentions.lookup(affected_codes)),
                batch_id,
                removed=affected_codes,
            )
            # Write this last so that a batch replayed after a restart still sees its URLs' previous listings.
            listings.upsert(changed_listings, batch_id)

    return StreamingResult(
        [start_query(latest_per_url, process_batch, f"{folder}/checkpoint", trigger)],
        labels.read,
    )
