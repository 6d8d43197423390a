"""Tourism analytics: the geographic distribution of sites, site clustering and itinerary usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import distance_m, has_valid_coordinates
from waymark.functions.parsing import parse_number
from waymark.functions.text import normalize_name, fill_null
from waymark.operators import graph, spatial
from waymark.operators.columns import live, select_renamed, union_tagged
from waymark.operators.cooccurrence import top_cooccurring_items
from waymark.operators.lookups import semi_join, aggregate_per_key
from waymark.operators.ordering import top_per_group, with_previous
from waymark.operators.sketches import quantile_estimates
from waymark.plans.views import VISIT_ORDER, sites_with_commune_and_department
from waymark.runtime import materialize
from waymark.sources.catalog import Catalog

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def located_sites(catalog: Catalog) -> DataFrame:
    """Return the live sites with valid coordinates."""
    return live(catalog["sites"]).filter(has_valid_coordinates())


def _stops_of_live_itineraries(catalog: Catalog) -> DataFrame:
    return semi_join(
        catalog["itinerary_stops"],
        "parcours_id",
        live(catalog["itineraries"]).select("parcours_id"),
    )


def _live_stops(catalog: Catalog) -> DataFrame:
    return semi_join(
        _stops_of_live_itineraries(catalog),
        "site_id",
        live(catalog["sites"]).select("site_id"),
    )


def offer_rollup(catalog: Catalog) -> DataFrame:
    """Count live sites and their providers by commune, by department and overall. The total row is always present."""
    flags = {
        "n_sites": F.lit(True),
        "n_activities": F.col("est_activite"),
        "n_places": F.col("est_lieu"),
        "n_anonymized": F.col("anonymized"),
        "n_labelled": F.col("label_cite_caractere"),
    }
    per_provider = live(sites_with_commune_and_department(catalog)).groupBy(
        "department_id", "commune_id", "prestataire_id"
    )
    per_provider = per_provider.agg(
        *(F.count_if(flag).alias(name) for name, flag in flags.items())
    )
    measures = [fill_null(F.sum(name), 0).alias(name) for name in flags]
    measures.append(F.count_distinct("prestataire_id").alias("n_providers"))
    levels = {
        "commune": ["department_id", "commune_id"],
        "department": ["department_id"],
        "all": [],
    }
    return union_tagged(
        "level",
        {
            level: per_provider.groupBy(*keys).agg(*measures)
            for level, keys in levels.items()
        },
    )


def top_sites_per_department(catalog: Catalog, k: int = 10) -> DataFrame:
    """Return the top ``k`` live sites per department, ranked by live itinerary count, then creator count."""
    creators = live(catalog["itineraries"]).select("parcours_id", "createur_id")
    visits = catalog["itinerary_stops"].join(creators, "parcours_id")
    per_creator = visits.groupBy("site_id", "createur_id").agg(
        F.count_distinct("parcours_id").alias("visits")
    )
    popularity = per_creator.groupBy("site_id").agg(
        F.sum("visits").alias("n_itineraries"), F.count("*").alias("n_creators")
    )
    enriched = popularity.join(
        live(sites_with_commune_and_department(catalog)), "site_id"
    )
    order = [F.desc("n_itineraries"), F.desc("n_creators"), "site_id"]
    ranked = top_per_group(enriched, ["department_id"], order, k, "site_rank")
    return ranked.select("department_id", "site_rank", *popularity.columns)


def itinerary_summary(catalog: Catalog) -> DataFrame:
    """Summarize each live itinerary: straight-line length and counts of stops, stops with no live site and communes."""
    sites = live(catalog["sites"]).select("site_id", "commune_id", *_COORDINATE_COLUMNS)
    stops = _stops_of_live_itineraries(catalog).join(sites, "site_id", "left")
    counts = stops.groupBy("parcours_id").agg(
        F.count("*").alias("n_stops"),
        F.count_if(F.col("commune_id").isNull()).alias("n_dead_stops"),
        F.count_distinct("commune_id").alias("n_communes"),
    )
    legs = with_previous(
        stops.filter(has_valid_coordinates()).drop("commune_id"),
        ["parcours_id"],
        VISIT_ORDER,
        _COORDINATE_COLUMNS,
    )
    leg_km = (
        distance_m("previous.latitude", "previous.longitude", *_COORDINATE_COLUMNS)
        / 1000
    )
    lengths = legs.groupBy("parcours_id").agg(
        F.sum(leg_km).alias("length_km"), F.max(leg_km).alias("longest_leg_km")
    )
    summary = (
        live(catalog["itineraries"])
        .select("parcours_id")
        .join(counts, "parcours_id", "left")
    )
    return summary.join(lengths, "parcours_id", "left").fillna(
        0, [*counts.columns[1:], "length_km"]
    )


def nearby_places(catalog: Catalog, radius_m: float = 2000, k: int = 3) -> DataFrame:
    """Return the ``k`` nearest places within ``radius_m`` of each activity with valid coordinates."""
    sites = located_sites(catalog).withColumnRenamed("site_id", "id")
    activities, places = (
        sites.filter(flag).select("id", *_COORDINATE_COLUMNS)
        for flag in ("est_activite", "est_lieu")
    )
    return spatial.k_nearest(activities, places, radius_m, k).toDF(
        "site_id", "place_rank", "place_id", "distance_m"
    )


def match_activities_to_pois(
    activity_feed: DataFrame, poi_feed: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Match each activity to the nearest point of interest with the same normalized name within ``radius_m``."""

    def prepare_points(df: DataFrame, name_col: str) -> DataFrame:
        points = df.select(
            F.col("row_pos").alias("id"),
            normalize_name(name_col).alias("name"),
            *_COORDINATE_COLUMNS,
        )
        return materialize(points).filter(
            has_valid_coordinates() & (F.col("name") != "")
        )

    activities = prepare_points(activity_feed, "nom_site")
    pois = prepare_points(
        poi_feed.withColumns(
            {name: parse_number(name) for name in _COORDINATE_COLUMNS}
        ),
        "nom_du_poi",
    )
    candidate_pois = semi_join(pois, "name", aggregate_per_key(activities, ["name"]))
    matches = spatial.nearest_and_count(activities, candidate_pois, ["name"], radius_m)
    return matches.toDF("activity_pos", "poi_pos", "distance_m", "n_matches")


def sites_visited_together(catalog: Catalog, k: int = 5) -> DataFrame:
    """Return the top ``k`` co-occurring sites for each live site. A pair must share at least two live itineraries."""
    basket_items = select_renamed(
        _live_stops(catalog), {"parcours_id": "basket", "site_id": "item"}
    )
    top_pairs = top_cooccurring_items(basket_items, k).withColumn(
        "share", F.col("n_shared") / F.col("n_baskets")
    )
    return top_pairs.drop("n_baskets").toDF(
        "site_id", "pair_rank", "other_site_id", "n_together", "share"
    )


def site_route_rank(catalog: Catalog, iterations: int = 20) -> DataFrame:
    """Compute PageRank for the live sites, using the legs between consecutive stops as edges."""
    legs = with_previous(
        _live_stops(catalog), ["parcours_id"], VISIT_ORDER, ["site_id"]
    )
    edges = legs.select(
        F.col("previous.site_id").alias("src"), F.col("site_id").alias("dst")
    )
    return graph.page_rank(
        live(catalog["sites"]).select("site_id"), edges, iterations
    ).toDF("site_id", "score")


def _with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add each node's connected ``component``. An isolated node forms its own component."""
    components = materialize(graph.connected_components(edges)).withColumnRenamed(
        "node", node_col
    )
    return df.join(components, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def poi_duplicate_clusters(poi_feed: DataFrame) -> DataFrame:
    """Cluster rows that match on name and commune, or on coordinates, directly or transitively.

    To avoid pairwise edges, each match group is represented by its first row, and each row becomes one edge
    between its name group and its coordinate group. A group therefore adds at most one edge per row.
    """
    parsed = poi_feed.select(
        "row_pos",
        normalize_name("nom_du_poi").alias("name"),
        F.col("code_postal_et_commune").alias("commune"),
        *(parse_number(name).alias(name) for name in _COORDINATE_COLUMNS),
    )
    pois = parsed = materialize(parsed)
    for endpoint, keys, missing_value in (
        ("src", ["name", "commune"], ""),
        ("dst", _COORDINATE_COLUMNS, 0),
    ):
        linkable = parsed.filter(
            (F.col(keys[0]) != missing_value) & (F.col(keys[1]) != missing_value)
        )
        pois = pois.join(
            aggregate_per_key(linkable, keys, F.min("row_pos").alias(endpoint)),
            keys,
            "left",
        )
    pois = materialize(
        pois.select(
            "row_pos", "src", "dst", F.coalesce("src", "dst", "row_pos").alias("node")
        )
    )
    members = _with_component(pois, "node", pois.dropna(subset=["src", "dst"]))
    clusters = aggregate_per_key(
        members,
        ["component"],
        F.min("row_pos").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
    )
    return members.join(clusters, "component").select(
        "row_pos", "cluster_id", "cluster_size"
    )


def site_hotspots(
    catalog: Catalog, cells_per_degree: int = 32, min_sites: int = 3
) -> DataFrame:
    """Find clusters of adjacent grid cells that each contain at least ``min_sites`` live sites."""
    # Cell id = row * row_width + column. The padding prevents false adjacency between rows at the antimeridian.
    row_width = 360 * cells_per_degree + 4
    cell = F.floor(F.col("latitude") * cells_per_degree) * row_width + F.floor(
        F.col("longitude") * cells_per_degree
    )
    subtotals = located_sites(catalog).groupBy(cell.alias("cell"), "commune_id")
    subtotals = materialize(
        subtotals.agg(
            F.count("*").alias("n_sites"),
            F.min("site_id").alias("site_id"),
            *(F.sum(name).alias(name) for name in _COORDINATE_COLUMNS),
        )
    )
    dense = (
        subtotals.groupBy("cell")
        .agg(F.sum("n_sites").alias("n"))
        .filter(F.col("n") >= min_sites)
        .select("cell")
    )
    forward_neighbors = F.array(
        *(
            F.col("cell") + offset
            for offset in (1, row_width - 1, row_width, row_width + 1)
        )
    )
    edges = semi_join(
        dense.select(
            F.col("cell").alias("src"), F.explode(forward_neighbors).alias("dst")
        ),
        "dst",
        dense,
    )
    hotspots = _with_component(
        semi_join(subtotals, "cell", dense), "cell", edges
    ).groupBy("component")
    return hotspots.agg(
        F.min("site_id").alias("hotspot_id"),
        F.count_distinct("cell").alias("n_cells"),
        F.sum("n_sites").alias("n_sites"),
        F.count_distinct("commune_id").alias("n_communes"),
        *((F.sum(name) / F.sum("n_sites")).alias(name) for name in _COORDINATE_COLUMNS),
    ).drop("component")


def coordinate_quantiles(
    catalog: Catalog, percents: tuple[int, ...] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles of live site coordinates per department, including out-of-range values."""
    sites = live(catalog["sites"]).join(catalog["communes"], "commune_id")
    unpivoted = sites.unpivot(
        "department_id", _COORDINATE_COLUMNS, "column_name", "value"
    )
    non_missing = unpivoted.filter((F.col("value") != 0) & ~F.isnan("value"))
    return quantile_estimates(
        non_missing, ["department_id", "column_name"], "value", percents
    )
