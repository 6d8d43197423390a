"""Enrich sites with labels, departments and Breton names, and merge all sources into one wide table.

Join keys must match exactly, and null or blank keys never match. Lookup tables are aggregated before
the join, so a hot commune key on the site side causes no extra fan-out.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from waymark.functions.parsing import parse_flag, parse_instant
from waymark.functions.text import has_text, fill_null
from waymark.operators.columns import (
    conform_to_schema,
    ensure_columns,
    fill_defaults,
    strip_columns,
    union_all,
)
from waymark.operators.lookups import aggregate_per_key
from waymark.schemas import (
    CATALOG,
    BOOLEAN,
    INT,
    LONG,
    DOUBLE,
    STRING,
    TIMESTAMP,
    struct_of,
)

WIDE_SCHEMA = struct_of(
    origin=STRING,
    row_pos=LONG,
    nom_site=STRING,
    description=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    updated_at=TIMESTAMP,
    code_insee=STRING,
    nom_commune=STRING,
    created_at=TIMESTAMP,
    anonymized=BOOLEAN,
    est_activite=BOOLEAN,
    est_lieu=BOOLEAN,
    label_cite_caractere=BOOLEAN,
    nom_department=STRING,
    nom_commune_breton=STRING,
    nom_department_breton=STRING,
    commune_fetch_id=LONG,
    commune_pair_pos=INT,
    department_fetch_id=LONG,
    department_pair_pos=INT,
)

# The first occurrence of each of a row's translations. Used to order rows that fan out in the translation joins.
TRANSLATION_ORDER = [
    "commune_fetch_id",
    "commune_pair_pos",
    "department_fetch_id",
    "department_pair_pos",
]

_NAME_COLUMNS = [
    "nom_site",
    "nom_commune",
    "nom_commune_breton",
    "nom_department",
    "nom_department_breton",
]


def _with_join_keys(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    for key in keys:
        lookup = lookup.filter(has_text(key))
    return lookup


def with_label(
    df: DataFrame, labels: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite ``label_cite_caractere`` with the flag from ``labels``, or false if there is no match.

    The join key defaults to the commune code, or the commune and department names if either side has no code column.
    """
    common_columns = set(df.columns) & set(labels.columns)
    keys = list(
        keys
        or (
            ["code_insee"]
            if "code_insee" in common_columns
            else ["nom_commune", "nom_department"]
        )
    )
    if not common_columns.issuperset(keys):
        raise ValueError(
            f"Sites and labels must both have the columns {', '.join(keys)}."
        )
    lookup = aggregate_per_key(
        _with_join_keys(labels, keys),
        keys,
        F.bool_or("label_cite_caractere").alias("_label"),
    )
    joined = df.join(lookup, keys, "left")
    return joined.withColumn("label_cite_caractere", fill_null("_label", False)).drop(
        "_label"
    )


def with_gazetteer(df: DataFrame, communes: DataFrame) -> DataFrame:
    """Look up the department by INSEE code, and fill null commune names with the official name."""
    names = F.min(
        F.struct(F.col("nom_commune").alias("_official"), "nom_department")
    ).alias("names")
    lookup = aggregate_per_key(
        _with_join_keys(communes, ["code_insee"]), ["code_insee"], names
    ).select("code_insee", "names.*")
    joined = df.join(lookup, "code_insee", "left")
    return joined.withColumn(
        "nom_commune", F.coalesce("nom_commune", "_official")
    ).drop("_official")


def _translation_lookup(translations: DataFrame, level: str) -> DataFrame:
    """Return the distinct commune or department translations, each with the position of its first occurrence."""
    name = f"nom_{level}"
    breton_name = f"nom_{level}_breton"
    if level == "commune" and name not in translations.columns:
        translations = translations.withColumnsRenamed(
            {"nom": name, "nom_breton": breton_name}
        )
    pairs = conform_to_schema(
        translations,
        struct_of(**{name: STRING, breton_name: STRING}, fetch_id=LONG, pair_pos=INT),
    )
    first_seen = F.min(
        F.struct(
            *(
                F.col(column).alias(f"{level}_{column}")
                for column in ("fetch_id", "pair_pos")
            )
        )
    )
    lookup = aggregate_per_key(
        _with_join_keys(pairs, [name]),
        [name, breton_name],
        first_seen.alias("first_seen"),
    )
    return lookup.select(name, breton_name, "first_seen.*")


def with_translations(df: DataFrame, translations: DataFrame) -> DataFrame:
    """Add the Breton commune and department names, defaulting to ``''``. Rows fan out on multiple translations.

    ``translations`` may have separate commune and department columns, or contain raw (nom, nom_breton) pairs,
    which are all treated as communes. Any other schema produces no matches.
    """
    for level in ("commune", "department"):
        df = df.join(_translation_lookup(translations, level), f"nom_{level}", "left")
    return fill_defaults(df, {"nom_commune_breton": "", "nom_department_breton": ""})


def merge_sources(
    *,
    pois: DataFrame,
    activities: DataFrame,
    labels: DataFrame,
    gazetteer: DataFrame,
    translations: DataFrame,
) -> DataFrame:
    """Union and enrich points of interest and activities into the wide table, without deduplicating across feeds.

    Points of interest carry a postal code, but it is looked up as an INSEE code.
    ``audits.audit_postal_codes`` measures the impact.
    """
    pois = strip_columns(pois, ["nom_commune"]).withColumn("origin", F.lit("poi"))
    activities = activities.filter(~F.col("nom_commune").eqNullSafe("")).withColumn(
        "origin", F.lit("activity")
    )
    flag_defaults = dict.fromkeys(("est_activite", "est_lieu", "anonymized"), False)
    sites = union_all(
        ensure_columns(feed, flag_defaults) for feed in (pois, activities)
    )
    wide = conform_to_schema(
        with_translations(
            with_gazetteer(with_label(sites, labels), gazetteer), translations
        ),
        WIDE_SCHEMA,
    )
    return strip_columns(wide.fillna(""), _NAME_COLUMNS)


def cast_site_snapshot(raw_sites: DataFrame, as_of: datetime) -> DataFrame:
    """Cast a site table read as strings to its expected types, and add any missing wide table columns.

    Flags are false unless they parse as true, creation and update times default to ``as_of``, and missing string
    columns default to ``''``. Columns in neither the wide schema nor the catalog's sites schema remain strings.
    """

    def cast_field(field: StructField) -> Column:
        if field.dataType == BOOLEAN:
            return parse_flag(field.name)
        if field.dataType == TIMESTAMP:
            return fill_null(
                parse_instant(field.name), None if field.name == "deleted_at" else as_of
            )
        return F.col(field.name).try_cast(field.dataType)

    sites = ensure_columns(raw_sites, dict.fromkeys(WIDE_SCHEMA.names, ""))
    known_fields = [
        field
        for field in (*WIDE_SCHEMA, *CATALOG["sites"].schema)
        if field.name in sites.columns
    ]
    return sites.withColumns({field.name: cast_field(field) for field in known_fields})
