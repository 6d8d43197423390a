"""Normalize the wide table into the catalog tables. The load is idempotent."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark import presets
from waymark.functions.text import empty_as_null, has_text
from waymark.operators.columns import literal_rows, union_tagged, union_all
from waymark.operators.dedupe import keep_first
from waymark.operators.lookups import semi_join, aggregate_per_key, anti_join
from waymark.operators.maintenance import (
    Change,
    assign_ids,
    first_true_condition,
    select_rejected,
)
from waymark.operators.ordering import with_position
from waymark.plans.merging import TRANSLATION_ORDER
from waymark.runtime import concurrently, materialize
from waymark.schemas import CATALOG, INT, LONG, STRING, struct_of
from waymark.sources.catalog import Catalog

# Together with the commune, these columns form the deduplication key for sites.
SITE_VALUE_COLUMNS = [
    "nom_site",
    "est_activite",
    "est_lieu",
    "description",
    "latitude",
    "longitude",
    "created_at",
    "updated_at",
    "anonymized",
]

_SITE_ORDER = ["source_rank", "row_pos"]
_ROW_ORDER = [*_SITE_ORDER, *TRANSLATION_ORDER]
_SEED_RANK = 2
_COMMUNE_VALUE_COLUMNS = [
    "nom_commune",
    "nom_commune_breton",
    "code_insee",
    "label_cite_caractere",
    "nom_department",
]


def _with_source_rank(wide: DataFrame) -> DataFrame:
    """Add ``source_rank`` so that points of interest are loaded before activities."""
    return wide.withColumn("source_rank", (F.col("origin") != "poi").cast("int"))


def _id_by_name(table: DataFrame, name: str, key: str) -> DataFrame:
    """Build a name-to-id lookup, using the highest id when several rows share a name."""
    return aggregate_per_key(
        table.filter(has_text(name)), [name], F.max(key).alias(key)
    )


def upsert_departments(
    catalog: Catalog,
    wide: DataFrame,
    seeds: Iterable[tuple[str, str]] = presets.SEED_DEPARTMENTS,
) -> DataFrame:
    """Return all departments after the upsert, with their ``outcome``: inserted, updated or unchanged.

    If a name has several translations, they are ordered by first occurrence and the last one is used.
    """
    seed_rows = literal_rows(
        wide.sparkSession,
        [(*pair, _SEED_RANK, index) for index, pair in enumerate(seeds)],
        struct_of(
            nom_department=STRING,
            nom_department_breton=STRING,
            source_rank=INT,
            row_pos=LONG,
        ),
    )
    source_rows = union_all([_with_source_rank(wide), seed_rows]).filter(
        has_text("nom_department")
    )
    pairs = source_rows.groupBy(
        "nom_department", empty_as_null("nom_department_breton").alias("translation")
    )
    pairs = pairs.agg(F.min(F.struct(*_ROW_ORDER)).alias("first_seen"))
    incoming = pairs.groupBy("nom_department").agg(
        F.max_by("translation", "first_seen").alias("translation"),
        F.min("first_seen").alias("first_seen"),
    )
    is_new = F.col("stored_id").isNull()
    is_in_source = F.col("first_seen").isNotNull()
    existing = catalog["departments"].withColumnRenamed("department_id", "stored_id")
    merged = existing.join(incoming, "nom_department", "full")
    merged = assign_ids(
        merged,
        "new_id",
        catalog.last_id("departments"),
        ["first_seen", "stored_id"],
        is_new,
    )
    is_changed = is_in_source & ~F.col("translation").eqNullSafe(
        F.col("nom_department_breton")
    )
    translation = F.when(is_in_source, F.col("translation")).otherwise(
        F.col("nom_department_breton")
    )
    return merged.select(
        F.coalesce("stored_id", "new_id").alias("department_id"),
        "nom_department",
        translation.alias("nom_department_breton"),
        first_true_condition(
            {"inserted": is_new, "updated": is_changed}, "unchanged"
        ).alias("outcome"),
    )


def _with_commune_key(communes: DataFrame) -> DataFrame:
    """Add the natural key ``identity``: the INSEE code, or the commune and department names if there is no code."""
    has_code = has_text("code_insee")
    names = F.when(~has_code, F.struct("nom_commune", "nom_department")).alias("names")
    return communes.withColumn(
        "identity", F.struct(F.when(has_code, F.col("code_insee")).alias("code"), names)
    )


def new_communes(catalog: Catalog, wide: DataFrame) -> DataFrame:
    """Return the communes missing from the catalog, with new ids, keeping the first row per natural key."""
    existing = _with_commune_key(
        catalog["communes"].join(catalog["departments"], "department_id", "left")
    )
    candidates = _with_commune_key(
        _with_source_rank(wide).filter(
            has_text("nom_commune") & has_text("nom_department")
        )
    )
    deduped = keep_first(
        candidates.select("identity", *_COMMUNE_VALUE_COLUMNS, *_ROW_ORDER),
        ["identity"],
        _ROW_ORDER,
    )
    inserts = anti_join(deduped, "identity", existing.select("identity"))
    inserts = assign_ids(
        inserts, "commune_id", catalog.last_id("communes"), _ROW_ORDER
    ).select("commune_id", *_COMMUNE_VALUE_COLUMNS)
    return inserts.withColumns(
        {name: empty_as_null(name) for name in ("nom_commune_breton", "code_insee")}
    )


def _deduplicate_commune_rows(wide: DataFrame) -> DataFrame:
    """Deduplicate on commune and department attributes, keeping the first row from each feed."""
    dedupe_keys = [
        *_COMMUNE_VALUE_COLUMNS,
        "nom_department_breton",
        "origin",
        *TRANSLATION_ORDER,
    ]
    # Group null positions separately: they sort first, but ``min`` would ignore them.
    deduped = wide.groupBy(*dedupe_keys, F.col("row_pos").isNull()).agg(
        F.min("row_pos").alias("row_pos")
    )
    return deduped.select(*dedupe_keys, "row_pos")


def load_areas(catalog: Catalog, wide: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all departments (see ``upsert_departments``) and all communes (with ``is_new``) after the load."""
    areas = materialize(_deduplicate_commune_rows(wide))
    steps = {"departments": upsert_departments, "communes": new_communes}
    results = concurrently(
        wide.sparkSession,
        {name: partial(step, catalog, areas) for name, step in steps.items()},
    )
    department_ids = _id_by_name(
        results["departments"], "nom_department", "department_id"
    )
    inserts = materialize(
        results["communes"]
        .join(department_ids, "nom_department")
        .drop("nom_department")
    )
    existing = catalog["communes"].withColumn("is_new", F.lit(False))
    return results["departments"], existing.unionByName(
        inserts.withColumn("is_new", F.lit(True))
    )


def _with_commune_id(
    wide: DataFrame, communes: DataFrame, use_codes: bool
) -> DataFrame:
    resolved = wide.join(
        _id_by_name(communes, "nom_commune", "commune_id"), "nom_commune", "left"
    )
    if not use_codes:
        return resolved
    keys = ["nom_commune", "code_insee"]
    code_lookup = aggregate_per_key(
        communes.filter(has_text(keys[0]) & has_text(keys[1])),
        keys,
        F.max("commune_id").alias("coded_id"),
    )
    return resolved.join(code_lookup, keys, "left").withColumn(
        "commune_id", F.coalesce("coded_id", "commune_id")
    )


def _find_sites_with_matching_hash(catalog: Catalog, wide: DataFrame) -> DataFrame:
    """Return the existing sites whose hash matches a wide table row. For a small batch, the hashes are broadcast."""
    row_hash = F.xxhash64(*SITE_VALUE_COLUMNS)
    existing = catalog["sites"].select(
        *SITE_VALUE_COLUMNS, "commune_id", row_hash.alias("digest")
    )
    return semi_join(existing, "digest", wide.select(row_hash)).drop("digest")


def classify_sites(
    catalog: Catalog, wide: DataFrame, communes: DataFrame, use_codes: bool = False
) -> DataFrame:
    """Deduplicate the wide table's sites and assign each a ``status``, plus a new ``site_id`` if it is "loaded".

    Communes are resolved by name; ``audits.audit_ambiguous_commune_names`` measures the impact. With ``use_codes``,
    the INSEE code disambiguates communes that share a name. Skipped sites keep only the values that identify
    them in a report.
    """
    resolved = _with_commune_id(wide, communes, use_codes)
    # A commune id determines its name, so incoming and existing sites can be matched in a single aggregation.
    unresolved_name = F.when(F.col("commune_id").isNull(), F.col("nom_commune")).alias(
        "unresolved_name"
    )
    incoming = resolved.select(
        *SITE_VALUE_COLUMNS, "commune_id", unresolved_name, "origin", "row_pos"
    )
    deduped = aggregate_per_key(
        union_all([incoming, _find_sites_with_matching_hash(catalog, wide)]),
        [*SITE_VALUE_COLUMNS, "commune_id", "unresolved_name"],
        F.min(F.when(F.col("origin") == "poi", F.col("row_pos"))).alias("first_poi"),
        F.min("row_pos").alias("first_row"),
        F.bool_or(F.col("origin").isNull()).alias("is_stored"),
    )
    status = first_true_condition(
        {
            "blank_name": ~has_text("nom_site"),
            "unresolved_commune": F.col("commune_id").isNull(),
            "already_stored": F.col("is_stored"),
        },
        otherwise="loaded",
    )
    classified = deduped.dropna(subset="first_row").select(
        F.when(F.col("first_poi").isNull(), "activity")
        .otherwise("poi")
        .alias("origin"),
        F.coalesce("first_poi", "first_row").alias("row_pos"),
        "nom_site",
        *(
            F.when(status == "loaded", F.col(name)).alias(name)
            for name in SITE_VALUE_COLUMNS
            if name != "nom_site"
        ),
        "commune_id",
        "unresolved_name",
        status.alias("status"),
    )
    is_loaded = F.col("status") == "loaded"
    # Exclude skipped sites from the sort, since they make up most of a redelivered feed.
    numbered = with_position(
        _with_source_rank(classified),
        _SITE_ORDER,
        "site_id",
        catalog.last_id("sites") + 1,
        is_loaded,
    )
    return numbered.drop("source_rank")


def unresolved_communes(wide: DataFrame, communes: DataFrame) -> DataFrame:
    """Return the commune names that do not resolve to an id, with the number of affected source rows per feed."""
    unmatched = anti_join(
        wide,
        "nom_commune",
        _id_by_name(communes, "nom_commune", "commune_id").select("nom_commune"),
    )
    return (
        unmatched.select("nom_commune", "origin", "row_pos")
        .distinct()
        .groupBy("nom_commune")
        .agg(
            F.count_if(F.col("origin") == "poi").alias("n_pois"),
            F.count_if(F.col("origin") == "activity").alias("n_activities"),
        )
    )


@dataclass(frozen=True)
class LoadResult:
    """The results of ``load_areas`` and ``classify_sites`` for one wide table."""

    departments: DataFrame
    communes: DataFrame
    assessed_sites: DataFrame

    @property
    def new_sites(self) -> DataFrame:
        return self.assessed_sites.filter(F.col("status") == "loaded")

    def as_change(self) -> Change:
        return Change(
            {"departments": self.departments, "communes": self.communes},
            self.new_sites,
            select_rejected(
                self.assessed_sites,
                "loaded",
                ["origin", "row_pos", "nom_site", "unresolved_name"],
            ),
            appended={"sites": self.new_sites},
        )


def plan_load(catalog: Catalog, wide: DataFrame, use_codes: bool = False) -> LoadResult:
    """Load parent tables before child tables. The wide table is read three times, so it should be persisted."""
    departments, communes = load_areas(catalog, wide)
    return LoadResult(
        departments, communes, classify_sites(catalog, wide, communes, use_codes)
    )


def table_sizes(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and maximum key of each table, including soft-deleted rows."""
    sizes = {
        name: catalog[name].agg(
            F.count("*").alias("n_rows"), F.max(table.key).alias("max_id")
        )
        for name, table in CATALOG.items()
    }
    return union_tagged("table_name", sizes)
