"""Stages of the feed-to-catalog pipeline that are shared by several jobs."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.columns import literal_rows
from waymark.operators.maintenance import missing_seeds
from waymark.plans import cleaning, extraction, loading, merging, staging
from waymark.plans.cleaning import CleanedSource
from waymark.runtime import concurrently, materialize, observe_metrics
from waymark.schemas import CATALOG, LONG, STRING, struct_of
from waymark.sources.catalog import seed_roles
from waymark.sources.delimited import (
    GAZETTEER_LAYOUT,
    POI_LAYOUT,
    FeedLayout,
    read_delimited,
)
from waymark.sources.documents import append_documents
from waymark.sources.relational import Database
from waymark.sources.table_store import TableStore
from waymark.workspace import Workspace

SOURCES = ("pois", "activities", "labels", "gazetteer", "translations")

_LOADED_TABLES = ("departments", "communes", "sites")

LOAD_COUNTS_SCHEMA = struct_of(
    table_name=STRING, n_before=LONG, n_inserted=LONG, n_updated=LONG, n_after=LONG
)


def read_feed(work: Workspace, name: str, path: str, layout: FeedLayout) -> DataFrame:
    """Read a feed from Parquet if the path ends in ``.parquet``, otherwise from delimited files."""
    if str(path).rstrip("/").endswith(".parquet"):
        return work.spark.read.schema(layout.schema).parquet(str(path))
    feed = read_delimited(work.spark, str(path), layout)
    work.rejects(f"{name}_records").overwrite(feed.rejects)
    return feed.rows


def stage_pois(
    work: Workspace, feed_path: str, collection: str, as_of: datetime
) -> None:
    documents_df = staging.build_poi_documents(
        read_feed(work, "poi", feed_path, POI_LAYOUT), as_of
    )
    work.report(
        "stage_poi_documents", {"n_added": append_documents(documents_df, collection)}
    )


def get_staging_area(
    work: Workspace, jdbc_url: str | None = None
) -> TableStore | Database:
    return (
        Database(work.spark, jdbc_url)
        if jdbc_url
        else TableStore(work.spark, work.path("staging/gazetteer"))
    )


def stage_gazetteer(
    work: Workspace, feed_path: str, staging_area: TableStore | Database
) -> None:
    gazetteer = staging.normalize_gazetteer(
        read_feed(work, "gazetteer", feed_path, GAZETTEER_LAYOUT)
    )
    concurrently(
        work.spark,
        {
            "tables": lambda: staging_area.replace(
                staging.build_staging_tables(gazetteer)
            ),
            "rejects": lambda: work.rejects("stage_gazetteer").overwrite(
                gazetteer.rejects
            ),
        },
    )


def read_official_communes(work: Workspace) -> DataFrame:
    """Return the communes that gazetteer staging would keep, without the cost of assigning IDs."""
    return staging.normalize_gazetteer(work.source("gazetteer")).communes


def labels(work: Workspace) -> CleanedSource:
    return cleaning.clean_labels(extraction.label_items(work.source("web_fetches")))


def translations(work: Workspace) -> CleanedSource:
    return cleaning.clean_translations(
        extraction.name_pairs(work.source("web_fetches"))
    )


def pois(work: Workspace, as_of: datetime) -> CleanedSource:
    return cleaning.clean_pois(staging.cast_pois(work.source("poi_feed"), as_of), as_of)


def activities(work: Workspace, as_of: datetime) -> CleanedSource:
    return cleaning.clean_activities(work.source("activity_feed"), as_of)


def publish_cleaned(work: Workspace, source: str, cleaned: CleanedSource) -> DataFrame:
    """Write a cleaned source's snapshot and report its metrics in a single pass. Returns the snapshot."""
    observed_df, observation = observe_metrics(cleaned.screened, **cleaned.figures)
    snapshot = work.snapshot(f"clean_{source}")
    snapshot_df = snapshot.overwrite(replace(cleaned, screened=observed_df).rows)
    work.report(f"clean_{source}", {"n_rows": snapshot.n_rows, **observation.get})
    return snapshot_df


def materialize_lookups(work: Workspace) -> dict[str, DataFrame]:
    """Materialize the three lookup tables used to enrich sites, so Spark can decide whether to broadcast them."""
    return concurrently(
        work.spark,
        {
            "labels": lambda: materialize(labels(work).rows),
            "gazetteer": lambda: materialize(read_official_communes(work)),
            "translations": lambda: materialize(translations(work).rows),
        },
    )


def merge(work: Workspace, **source_dfs: DataFrame) -> DataFrame:
    """Merge the cleaned sources into the wide table. Omitted sources are read from snapshots, which must exist."""
    snapshots = {
        name: work.snapshot(f"clean_{name}").read()
        for name in SOURCES
        if name not in source_dfs
    }
    return merging.merge_sources(**source_dfs, **snapshots)


def build_wide_table(work: Workspace, as_of: datetime) -> DataFrame:
    """Build the wide table directly from the input tables, cleaning and enriching the site feeds in one pass."""
    return merge(
        work,
        pois=pois(work, as_of).rows,
        activities=activities(work, as_of).rows,
        **materialize_lookups(work),
    )


def get_missing_tables(work: Workspace) -> dict[str, DataFrame]:
    """Return the catalog tables not yet stored, plus an updated roles table if any seed roles are missing."""
    tables = {
        name: work.catalog[name] for name in CATALOG if not work.store.holds(name)
    }
    if "roles" not in tables:
        roles_df = work.catalog["roles"]
        missing_roles_df = missing_seeds(
            roles_df, seed_roles(work.spark), roles_df.columns
        )
        if not missing_roles_df.isEmpty():
            tables["roles"] = roles_df.unionByName(missing_roles_df)
    return tables


def _get_row_counts(work: Workspace) -> dict[str, int]:
    """Return row counts for the stored tables (recorded at write time) and for the exports that a load appends to.

    Roles have no export. Any other export is stored unchanged and is counted during that write.
    """
    stored_counts = {"roles": 0} | {
        name: entry["n_rows"] for name, entry in work.store.tables.entries.items()
    }
    export_count_tasks = {
        name: work.catalog[name].count
        for name in _LOADED_TABLES
        if name not in stored_counts
    }
    return stored_counts | concurrently(work.spark, export_count_tasks)


def load_catalog(
    work: Workspace, wide_df: DataFrame, after: Callable[[], object] = tuple
) -> DataFrame:
    """Load a materialized wide table as a single version of the whole catalog, and return per-table load counts.

    The version is committed only once the ``after`` callback has returned.
    """
    tasks = {
        "before": partial(_get_row_counts, work),
        "load": partial(loading.plan_load, work.catalog, wide_df),
    }
    before, load_plan = concurrently(work.spark, tasks).values()
    change = load_plan.as_change()
    change = replace(change, tables=get_missing_tables(work) | change.tables)
    unresolved_df = loading.unresolved_communes(wide_df, load_plan.communes).withColumn(
        "reason", F.lit("unresolved_commune")
    )
    results = concurrently(
        work.spark,
        {
            "commit": lambda: work.commit("load_sites", change, after=after),
            "unresolved": lambda: work.rejects("load_communes").overwrite(
                unresolved_df
            ),
            "n_updated": load_plan.departments.filter(
                F.col("outcome") == "updated"
            ).count,
        },
    )
    after, update_counts = _get_row_counts(work), {"departments": results["n_updated"]}
    work.report("load_catalog", after)
    before = after | before
    counts = [
        (
            name,
            before[name],
            after[name] - before[name],
            update_counts.get(name, 0),
            after[name],
        )
        for name in CATALOG
    ]
    return literal_rows(work.spark, counts, LOAD_COUNTS_SCHEMA)
