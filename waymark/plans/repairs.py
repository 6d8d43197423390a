"""Repairs for a stored catalog: fix dangling foreign keys and deduplicate sites."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import distance_m, has_valid_coordinates
from waymark.functions.text import normalize_name, fill_null
from waymark.operators.columns import live, union_tagged, union_all
from waymark.operators.dedupe import keep_first
from waymark.operators.lookups import (
    flag_key_exists,
    semi_join,
    aggregate_per_key,
    anti_join,
)
from waymark.operators.maintenance import (
    Change,
    first_true_condition,
    merge_values,
    remap_column,
)
from waymark.plans.views import VISIT_ORDER
from waymark.runtime import materialize
from waymark.schemas import CATALOG
from waymark.sources.catalog import Catalog

DUPLICATE_DISTANCE_M = 100

# At this resolution, any two points in a grid cell are within DUPLICATE_DISTANCE_M of each other.
_CELLS_PER_DEGREE = 1600

_BACKFILL_COLUMNS = ["prestataire_id", "est_activite", "est_lieu"]


def repair_dangling_keys(catalog: Catalog) -> Change:
    """Restore referential integrity: null out dangling optional keys and delete rows with dangling required keys.

    Parent tables are repaired first, so deletes cascade to child rows. The rejects store each deleted
    row in full as JSON, so it can be recovered once its parent is restored.
    """
    repaired, flagged = {}, {}
    for name, table in CATALOG.items():
        if not table.foreign_keys:
            continue
        df, should_delete, should_clear, cleared_cols = (
            catalog[name],
            F.lit(False),
            F.lit(False),
            {},
        )
        for fk in table.foreign_keys:
            parent = repaired.get(fk.parent, catalog[fk.parent])
            df = flag_key_exists(
                df, fk.column, parent, CATALOG[fk.parent].key, f"has_{fk.parent}"
            )
            is_dangling = F.col(fk.column).isNotNull() & ~F.col(f"has_{fk.parent}")
            if fk.column in table.required:
                should_delete |= is_dangling
            else:
                should_clear |= is_dangling
                cleared_cols[fk.column] = F.when(~is_dangling, F.col(fk.column))
        action = first_true_condition(
            {"removed": should_delete, "cleared": should_clear}
        )
        flagged[name] = materialize(df.withColumn("action", action))
        repaired[name] = flagged[name].filter(~should_delete).withColumns(cleared_cols)

    def get_affected_rows(name: str, df: DataFrame) -> DataFrame:
        record = F.to_json(
            F.struct(*CATALOG[name].schema.names), {"timeZone": "UTC"}
        ).alias("record")
        return df.dropna(subset="action").select(
            F.col(CATALOG[name].key).alias("row_id"), "action", record
        )

    actions = union_tagged(
        "table_name",
        {name: get_affected_rows(name, df) for name, df in flagged.items()},
    )
    removed = actions.filter(F.col("action") == "removed").drop("action")
    return Change(
        repaired,
        actions.drop("record"),
        removed.withColumn("reason", F.lit("dangling_key")),
    )


def _find_duplicate_candidates(sites: DataFrame) -> DataFrame:
    """Return non-deleted sites that match another on commune, description and name (ignoring its case and punctuation).

    ``kin`` is the lowest site id in each candidate group.
    """
    name = normalize_name("nom_site", r"\p{L}\p{N}").alias("name")
    digest = F.sha2(fill_null("description", ""), 256).alias("digest")
    position = F.when(has_valid_coordinates(), F.struct("latitude", "longitude")).alias(
        "position"
    )
    normalized = materialize(
        live(sites).select(
            "site_id", "commune_id", name, digest, position, *_BACKFILL_COLUMNS
        )
    )
    match_keys = ["commune_id", "name", "digest"]
    groups = aggregate_per_key(
        normalized.filter(F.col("name") != ""),
        match_keys,
        F.min("site_id").alias("kin"),
        F.count("*").alias("n"),
    )
    return materialize(
        normalized.join(groups.filter("n > 1"), match_keys).drop(*match_keys, "n")
    )


def _with_location_cluster(candidates: DataFrame) -> DataFrame:
    """Add ``place``, a cluster id shared by nearby candidates in a group. It is null if the cluster is ambiguous.

    Sites in the same grid cell share a cluster, and the lowest-id site represents the cell. A cell merges into the
    neighbor with the lowest-id representative in range, unless that neighbor merges elsewhere. This prevents chaining.
    """
    grid_cols = {
        axis: F.floor(F.col(f"position.{axis}") * _CELLS_PER_DEGREE)
        for axis in ("latitude", "longitude")
    }
    gridded = candidates.withColumns(grid_cols)
    cell_keys = ["kin", *grid_cols]
    representatives = materialize(
        keep_first(
            gridded.dropna(subset="position").select(*cell_keys, "site_id", "position"),
            cell_keys,
            ["site_id"],
        )
    )
    neighbors = representatives.withColumnsRenamed(
        {"site_id": "other", "position": "there"}
    )
    for axis in grid_cols:
        neighbors = neighbors.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    distance = distance_m(
        "position.latitude", "position.longitude", "there.latitude", "there.longitude"
    )
    nearby_pairs = representatives.join(neighbors, cell_keys).filter(
        distance <= DUPLICATE_DISTANCE_M
    )
    merge_targets = materialize(
        nearby_pairs.groupBy(*cell_keys, "site_id").agg(F.min("other").alias("wish"))
    )
    merge_targets = flag_key_exists(
        merge_targets,
        "wish",
        merge_targets.filter("wish = site_id"),
        "site_id",
        "is_granted",
    )
    clusters = merge_targets.select(
        *cell_keys,
        F.when(F.col("is_granted"), F.col("wish"))
        .otherwise(F.col("site_id"))
        .alias("place"),
    )

    cluster_id_ranges = aggregate_per_key(
        clusters,
        ["kin"],
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
    )
    fallback_cluster = F.when(
        F.col("first_place").eqNullSafe(F.col("last_place")),
        F.coalesce("first_place", "kin"),
    )
    clustered = gridded.join(clusters, cell_keys, "left").join(
        cluster_id_ranges, "kin", "left"
    )
    return clustered.select(
        *candidates.columns, F.coalesce("place", fallback_cluster).alias("place")
    )


def merge_duplicate_sites(catalog: Catalog, as_of: datetime) -> Change:
    """Merge duplicate sites into the one with the lowest id.

    Candidates in the same location cluster are duplicates. A candidate without coordinates joins the others if they
    form a single cluster, and is otherwise rejected as ambiguous. A candidate whose provider differs from the
    cluster's first non-null provider is rejected as a conflict. Rejected sites are left unchanged.

    The survivor's missing coordinates, provider and flags are backfilled from its duplicates, which are soft-deleted.
    Their stops are remapped to the survivor. An itinerary that then visits it twice keeps the earlier visit.
    """

    def first_non_null(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), F.col("site_id"))).alias(
            name
        )

    clustered = materialize(
        _with_location_cluster(_find_duplicate_candidates(catalog["sites"]))
    )
    providers = aggregate_per_key(
        clustered, ["place"], first_non_null("prestataire_id").alias("provider")
    )
    reject_conditions = {
        "ambiguous_place": F.col("place").isNull(),
        "provider_conflict": F.col("prestataire_id") != F.col("provider"),
    }
    validated = clustered.join(providers, "place", "left").withColumn(
        "reason", first_true_condition(reject_conditions)
    )
    mergeable = validated.filter(F.col("reason").isNull())
    survivors = aggregate_per_key(
        mergeable,
        ["place"],
        F.min("site_id").alias("kept_site_id"),
        *map(first_non_null, ["position", *_BACKFILL_COLUMNS]),
    )
    survivors = materialize(survivors)
    id_mapping = (
        mergeable.select("place", "site_id")
        .join(survivors, "place")
        .filter("site_id != kept_site_id")
    )
    id_mapping = materialize(id_mapping.select("site_id", "kept_site_id"))

    remapped_stops = remap_column(catalog["itinerary_stops"], "site_id", id_mapping)
    survivor_ids = aggregate_per_key(id_mapping, ["kept_site_id"])
    deduped_stops = keep_first(
        semi_join(remapped_stops, "site_id", survivor_ids),
        ["parcours_id", "site_id"],
        VISIT_ORDER,
    )
    stops = anti_join(remapped_stops, "site_id", survivor_ids).unionByName(
        deduped_stops
    )
    backfills = survivors.select(
        F.col("kept_site_id").alias("site_id"), "position.*", *_BACKFILL_COLUMNS
    )
    soft_deletes = id_mapping.select("site_id", F.lit(as_of).alias("deleted_at"))
    return Change(
        {
            "sites": merge_values(
                catalog["sites"], "site_id", union_all([backfills, soft_deletes])
            ),
            "itinerary_stops": stops,
        },
        id_mapping,
        validated.dropna(subset="reason").select(
            "site_id", F.col("kin").alias("first_namesake_id"), "reason"
        ),
    )
