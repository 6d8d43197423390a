"""End-to-end ETL pipeline from the five raw sources to the public site listing."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waymark.jobs import stages
from waymark.operators.columns import conform_to_schema, empty_rows
from waymark.plans import cleaning, extraction, staging, views
from waymark.presets import DEFAULT_RUN_TIME
from waymark.runtime import SideWrites, concurrently, materialize, observe_metrics
from waymark.schemas import POI_DOCUMENT_SCHEMA, SOURCE_SCHEMAS
from waymark.sources.delimited import ACTIVITY_LAYOUT, POI_LAYOUT
from waymark.sources.failures import is_source_failure
from waymark.sources.tables import table_path
from waymark.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceLocations:
    """Source paths. The three feeds are Parquet tables or delimited files; the rest are stored web fetches."""

    pois: str
    activities: str
    gazetteer: str
    labels: str
    translations: str

    @classmethod
    def in_folder(cls, data_dir: str) -> "SourceLocations":
        names = ("poi_feed", "activity_feed", "gazetteer", "web_fetches", "web_fetches")
        return cls(*(table_path(data_dir, name) for name in names))


@dataclass(frozen=True)
class _SourceSpec:
    schema: StructType
    extract: Callable[[], DataFrame]
    clean: Callable[[DataFrame], cleaning.CleanedSource]


def _build_source_specs(
    work: Workspace, locations: SourceLocations, as_of: datetime
) -> dict[str, _SourceSpec]:
    def extract_pois() -> DataFrame:
        # Bypass the document collection, since a rerun would append the same feed to it again.
        return staging.build_poi_documents(
            stages.read_feed(work, "poi", locations.pois, POI_LAYOUT), as_of
        )

    def extract_gazetteer() -> DataFrame:
        staging_area = stages.get_staging_area(work)
        stages.stage_gazetteer(work, locations.gazetteer, staging_area)
        return extraction.sorted_gazetteer(
            staging_area.read("staged_communes"),
            staging_area.read("staged_departments"),
        )

    def read_fetches(path: str) -> DataFrame:
        return work.spark.read.schema(SOURCE_SCHEMAS["web_fetches"]).parquet(path)

    return {
        "pois": _SourceSpec(
            POI_DOCUMENT_SCHEMA, extract_pois, partial(cleaning.clean_pois, as_of=as_of)
        ),
        "activities": _SourceSpec(
            ACTIVITY_LAYOUT.schema,
            lambda: stages.read_feed(
                work, "activity", locations.activities, ACTIVITY_LAYOUT
            ),
            partial(cleaning.clean_activities, as_of=as_of),
        ),
        "gazetteer": _SourceSpec(
            extraction.GAZETTEER_EXTRACT,
            extract_gazetteer,
            partial(cleaning.clean_gazetteer, order="sort_pos"),
        ),
        "labels": _SourceSpec(
            extraction.LABEL_ITEMS,
            lambda: extraction.label_items(read_fetches(locations.labels)),
            cleaning.clean_labels,
        ),
        "translations": _SourceSpec(
            extraction.NAME_PAIRS,
            lambda: extraction.name_pairs(read_fetches(locations.translations)),
            cleaning.clean_translations,
        ),
    }


def _extract_and_clean(
    work: Workspace, name: str, source: _SourceSpec, beside: SideWrites
) -> tuple[DataFrame, str]:
    """Extract, clean and snapshot a source. Return the cleaned rows and the extract used: live, snapshot or empty."""

    def clean(raw_df: DataFrame) -> tuple[DataFrame, dict]:
        cleaned = source.clean(raw_df)
        observed_df, observation = observe_metrics(cleaned.screened, **cleaned.figures)
        return materialize(replace(cleaned, screened=observed_df).rows), observation.get

    def publish() -> None:
        cleaned_snapshot = work.snapshot(f"clean_{name}")
        cleaned_snapshot.overwrite(cleaned_df, gzip=True)
        work.report(f"clean_{name}", {"n_rows": cleaned_snapshot.n_rows, **metrics})

    snapshot = work.snapshot(f"extract_{name}")
    try:
        # Spark evaluates lazily, so source errors may not surface until the rows are written.
        live_df = source.extract()
        tasks = {
            "snapshot": partial(snapshot.overwrite, live_df, gzip=True),
            "clean": partial(clean, live_df),
        }
        (cleaned_df, metrics), extract_type = (
            concurrently(work.spark, tasks)["clean"],
            "live",
        )
    except Exception as error:
        if not is_source_failure(work.spark, error, work.path("staging")):
            raise
        extract_type = "snapshot" if snapshot.exists() else "empty"
        log.warning(
            "Source %s can't be read, falling back to: %s. %s",
            name,
            extract_type,
            error,
        )
        fallback_df = (
            snapshot.read()
            if snapshot.exists()
            else empty_rows(work.spark, source.schema)
        )
        cleaned_df, metrics = clean(conform_to_schema(fallback_df, source.schema))
    beside.start(publish)
    return cleaned_df, extract_type


def run_full_etl(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_RUN_TIME,
    locations: SourceLocations | None = None,
) -> DataFrame:
    """Extract, clean, merge and load all sources, and return the public listing of the updated catalog.

    A source that is missing, corrupt or lacks columns falls back to its latest snapshot, or to an empty DataFrame
    if there is none. Any other error, including a snapshot write failure, fails the run. Snapshots are written
    concurrently as gzipped CSV and read only for fallback. The catalog is committed atomically at the end and the
    load skips existing records, so an interrupted job can safely be rerun with the same ``as_of``.

    ``locations`` defaults to the tables in ``data_dir``. Without ``data_dir``, the catalog starts empty.
    """
    work = Workspace(spark, data_dir, output_dir)
    sources = _build_source_specs(
        work, locations or SourceLocations.in_folder(data_dir), as_of
    )
    with SideWrites(spark) as writer:
        tasks = {
            name: partial(_extract_and_clean, work, name, source, writer)
            for name, source in sources.items()
        }
        results = concurrently(spark, tasks)
        work.report(
            "extracts_used",
            {name: extract_type for name, (_, extract_type) in results.items()},
        )
        wide_df = materialize(
            stages.merge(work, **{name: df for name, (df, _) in results.items()})
        )
        writer.start(lambda: work.snapshot("wide").overwrite(wide_df, gzip=True))
        stages.load_catalog(work, wide_df, after=writer.wait)
    return views.public_sites(work.catalog)
