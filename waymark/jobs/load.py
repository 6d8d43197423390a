"""Jobs that create the catalog, load the wide table into it and repair the loaded data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waymark.jobs import stages
from waymark.operators.maintenance import Change
from waymark.plans import loading, repairs
from waymark.presets import DEFAULT_RUN_TIME
from waymark.runtime import materialize
from waymark.workspace import Workspace


def create_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize missing catalog tables from the exports, seed the roles and return the size of each table."""
    work = Workspace(spark, data_dir, output_dir)
    if missing_tables := stages.get_missing_tables(work):
        work.store.commit(missing_tables)
    return loading.table_sizes(work.catalog)


def load_departments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert departments from the wide table by name, preserving existing IDs."""
    work = Workspace(spark, data_dir, output_dir)
    departments = loading.upsert_departments(
        work.catalog, stages.build_wide_table(work, as_of)
    )
    return work.commit(
        "load_departments", Change({"departments": departments}, departments)
    )


def load_communes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert communes with new codes from the wide table, along with the departments they reference."""
    work = Workspace(spark, data_dir, output_dir)
    departments, communes = loading.load_areas(
        work.catalog, materialize(stages.build_wide_table(work, as_of))
    )
    return work.commit(
        "load_communes",
        Change({"departments": departments, "communes": communes}, communes),
    )


def load_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Append new sites from the wide table, along with the communes and departments they reference."""
    work = Workspace(spark, data_dir, output_dir)
    load_plan = loading.plan_load(
        work.catalog, materialize(stages.build_wide_table(work, as_of))
    )
    return work.commit("load_sites", load_plan.as_change()).select(
        "site_id",
        "origin",
        "row_pos",
        "nom_site",
        "est_activite",
        "est_lieu",
        "description",
        "latitude",
        "longitude",
        "commune_id",
        "created_at",
        "updated_at",
        "anonymized",
    )


def load_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    from_snapshots: bool = False,
) -> DataFrame:
    """Load the full catalog from the wide table snapshot and return change counts per table.

    The snapshot is rebuilt first unless ``from_snapshots`` is set, in which case a missing one raises an error.
    """
    work = Workspace(spark, data_dir, output_dir)
    snapshot = work.snapshot("wide")
    if not from_snapshots:
        snapshot.overwrite(stages.build_wide_table(work, as_of))
    return stages.load_catalog(work, materialize(snapshot.read()))


def repair_dangling_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Nullify dangling foreign keys or delete orphaned rows, which can occur when tables are exported separately."""
    work = Workspace(spark, data_dir, output_dir)
    return work.commit(
        "repair_dangling_keys", repairs.repair_dangling_keys(work.catalog)
    )


def merge_duplicate_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Deduplicate sites and reassign the duplicates' itinerary stops to the surviving record."""
    work = Workspace(spark, data_dir, output_dir)
    return work.commit(
        "merge_duplicate_sites", repairs.merge_duplicate_sites(work.catalog, as_of)
    )
