"""Model training and batch inference jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.learning import person_names, recommender, text_classifier, zones
from waymark.operators.columns import empty_rows, union_tagged
from waymark.plans.insights import located_sites
from waymark.schemas import SOURCE_SCHEMAS
from waymark.workspace import Workspace


def learn_site_kind(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a text classifier to distinguish activities from places, and classify every site."""
    work = Workspace(spark, data_dir, output_dir)
    predictions = text_classifier.predict_site_kind(work.catalog["sites"])
    work.report("learn_site_kind", predictions.figures)
    return predictions.rows


def learn_activity_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a text classifier and predict activity categories, including for unlabeled activities."""
    work = Workspace(spark, data_dir, output_dir)
    predictions = text_classifier.predict_activity_category(
        work.source("activity_feed")
    )
    work.report("learn_activity_category", predictions.figures)
    return predictions.rows


def learn_tourist_zones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster geolocated sites into twenty compact zones."""
    return zones.assign_tourist_zones(
        located_sites(Workspace(spark, data_dir, output_dir).catalog)
    )


def recommend_next_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten additional sites per itinerary using a model trained on all itineraries."""
    work = Workspace(spark, data_dir, output_dir)
    recommendations = recommender.recommend(
        work.catalog["itinerary_stops"], work.catalog["sites"]
    )
    work.report("recommend_next_sites", recommendations.figures)
    return recommendations.rows


def _read_annotated_texts(work: Workspace, origin: str, name_column: str) -> DataFrame:
    """Unpivot a feed's names and descriptions, with manual person-name annotations where available."""
    table = f"{origin}_name_reviews"
    reviews = (
        work.source(table)
        if work.has_source(table)
        else empty_rows(work.spark, SOURCE_SCHEMAS[table])
    )
    fields = [
        F.lit("nom_site"),
        name_column,
        "in_name",
        F.lit("description"),
        "description",
        "in_description",
    ]
    df = work.source(f"{origin}_feed").join(reviews, "row_pos", "left")
    return df.select(
        "row_pos", F.stack(F.lit(2), *fields).alias("field", "text", "marked")
    ).dropna(subset="text")


def learn_person_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model to recognize given names and surnames, and detect person names in both site feeds."""
    work = Workspace(spark, data_dir, output_dir)
    texts = {
        "poi": _read_annotated_texts(work, "poi", "nom_du_poi"),
        "activity": _read_annotated_texts(work, "activity", "nom_site"),
    }
    detections = person_names.detect_names(union_tagged("origin", texts))
    work.report("learn_person_names", detections.figures)
    return detections.rows
