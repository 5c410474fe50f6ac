"""Location text analysis: similarity scoring, relaxed matching, place mentions and disambiguation by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.functions import albers, text
from landloom.functions.sqltext import with_computed_columns
from landloom.operators.lookup import Lookup
from landloom.operators.phrase_join import find_mentions
from landloom.plans.geocoding import geocoder
from landloom.plans.geocoding.gazetteer import MAX_DISTANCE
from landloom.plans.mapping.boundaries import index_boundaries
from landloom.sources.datasets import read_table
from landloom.workspace import run_concurrently, repartition_if_small

RELAXED_MAX_DISTANCE = 0.1


def score_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct pair of permit location texts with the geocoder's Jaro distance."""
    pairs = (
        read_table(spark, data_dir, "permits")
        .select("location", "project_location")
        .dropna()
        .distinct()
    )
    scored = pairs.withColumn(
        "distance", text.jaro_distance("location", "project_location")
    )
    return scored.selectExpr("*", f"distance <= {MAX_DISTANCE}D AS is_match")


def approx_wide_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest place names for badly misspelt locations, using twice the default distance threshold.

    Approximate recall would be acceptable here, but the join's filters are lossless, so no matches are missed.
    """
    place_names = read_table(spark, data_dir, "place_names")
    places, fuzzy_index = run_concurrently(
        spark,
        lambda: geocoder.build_place_lookup(place_names),
        lambda: geocoder.build_fuzzy_index(place_names, RELAXED_MAX_DISTANCE),
    )
    unmatched = places.join(
        read_table(spark, data_dir, "authorizations"),
        {"place_name": "project_location"},
        "anti",
    )
    return fuzzy_index.match(unmatched, "project_location")


def place_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find place names within location texts, matching whole words and ignoring case and punctuation."""
    names = read_table(spark, data_dir, "place_names").selectExpr(
        "src_ord AS place_ord", "geographical_name AS place_name"
    )
    return find_mentions(
        read_table(spark, data_dir, "authorizations"),
        "record_ord",
        "project_location",
        names,
        "place_name",
        "place_ord",
    )


def join_places_to_regions(place_names: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join gazetteer rows without nulls to each distinct containing ``region`` name (trimmed, lower case)."""
    projected = with_computed_columns(
        repartition_if_small(place_names.dropna()),
        point=albers.project("latitude", "longitude"),
    )
    in_regions = index_boundaries(boundaries, "region").holding(projected, how="inner")
    return in_regions.selectExpr(
        *place_names.columns, f"{text.normalize_label('nr_region')} AS region"
    ).distinct()


def geocode_by_declared_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate places that share a name using each record's declared region.

    Candidates are aggregated per name and region before the join, so ambiguous names cause no fan-out.
    """
    place_names = read_table(spark, data_dir, "place_names")
    first = "min(struct(src_ord AS place_ord, latitude, longitude))"

    def build_candidate_lookup(
        places: DataFrame, keys: list[str], alias: str
    ) -> Lookup:
        return Lookup.of(
            places.groupBy(*keys).agg(
                expr(f"{first} AS {alias}"), expr(f"count(*) AS {alias}_count")
            )
        )

    by_name, by_region = run_concurrently(
        spark,
        lambda: build_candidate_lookup(
            place_names.dropna(), ["geographical_name"], "candidate"
        ),
        lambda: build_candidate_lookup(
            join_places_to_regions(
                place_names, read_table(spark, data_dir, "boundaries")
            ),
            ["geographical_name", "region"],
            "fitting",
        ),
    )
    matched = by_name.join(
        read_table(spark, data_dir, "authorizations"),
        {"geographical_name": "project_location"},
    )
    return (
        by_region.join(
            matched,
            {
                "geographical_name": "project_location",
                "region": text.normalize_label("ats_region_name"),
            },
            "left",
        )
        .selectExpr("*", "coalesce(fitting, candidate) AS chosen")
        .selectExpr(
            "record_ord",
            "chosen.*",
            "candidate_count",
            "coalesce(fitting_count, 0L) AS fitting_count",
        )
    )
