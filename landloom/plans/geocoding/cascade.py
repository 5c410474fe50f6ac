"""Authorization geocoding jobs: the full cascade, its individual stages and unmatched records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.functions import albers, text
from landloom.functions.sqltext import with_computed_columns
from landloom.operators import features
from landloom.operators.ordered import OrderedGroups
from landloom.operators.picking import first_per_key
from landloom.plans.geocoding import geocoder
from landloom.plans.mapping.boundaries import index_boundaries
from landloom.sources.datasets import read_table
from landloom.workspace import materialize, run_concurrently


def geocode_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode by exact place name, then run fuzzy and parcel matching on the unmatched authorizations."""
    places, parcels, records = (
        read_table(spark, data_dir, name)
        for name in ("place_names", "parcels", "authorizations")
    )
    return geocoder.Geocoder(places, parcels).geocode(records).stacked()


def geocode_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode records by exact place name, using the coordinates of the name's first gazetteer row."""
    place_lookup = geocoder.build_place_lookup(
        read_table(spark, data_dir, "place_names")
    )
    return geocoder.match_exactly(
        read_table(spark, data_dir, "authorizations"), place_lookup
    )


def geocode_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of authorizations that have no exact match."""
    return geocoder.exclude_matched_authorizations(
        read_table(spark, data_dir, "authorizations"), geocode_exact(spark, data_dir)
    )


def _candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    place_names = read_table(spark, data_dir, "place_names")
    return geocoder.find_fuzzy_candidates(
        *run_concurrently(
            spark,
            lambda: materialize(geocode_leftovers(spark, data_dir)),
            lambda: geocoder.build_fuzzy_index(place_names),
            lambda: geocoder.build_place_lookup(place_names),
        )
    )


def geocode_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all fuzzy candidates for each unmatched authorization, so near ties can be reviewed."""
    candidates = _candidates(spark, data_dir).select(
        "record_ord",
        "place_name",
        "authorization_id",
        "project_location",
        "latitude",
        "longitude",
        "distance",
    )
    return (
        OrderedGroups.of(candidates, ["authorization_id"], geocoder.CANDIDATE_ORDER)
        .with_row_number("candidate_rank")
        .result()
    )


def best_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best fuzzy candidate for each authorization that has no exact match."""
    return geocoder.select_best_candidates(_candidates(spark, data_dir))


def extract_parcel_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract parcel IDs from location text, normalize them and flag those with an invalid length."""
    parcel_records = geocoder.with_parcel_id(
        read_table(spark, data_dir, "authorizations")
    )
    return parcel_records.select(
        "record_ord", "authorization_id", "raw_id", "clean_id", "nine_characters", "pid"
    )


def geocode_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join unmatched records that reference a parcel to its first shape; unknown IDs get a null shape."""
    unmatched = materialize(geocode_leftovers(spark, data_dir))
    return geocoder.match_parcels(unmatched, read_table(spark, data_dir, "parcels"))


def geocode_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the location texts of authorizations that no stage resolved, for manual review."""
    resolved = geocode_cascade(spark, data_dir).where(
        "stage != 'parcel' OR shape IS NOT NULL"
    )
    reason = rf"""CASE WHEN project_location IS NULL OR project_location NOT RLIKE r'\S' THEN 'blank'
        WHEN {text.mentions_parcel("project_location")} THEN 'parcel' ELSE 'name' END"""
    return (
        geocoder.exclude_matched_authorizations(
            read_table(spark, data_dir, "authorizations"), resolved
        )
        .groupBy("project_location")
        .agg(
            expr("count(*) AS record_count"),
            expr("count(DISTINCT authorization_id) AS authorization_count"),
            expr("min(record_ord) AS first_record_ord"),
        )
        .selectExpr("*", f"{reason} AS reason")
    )


def _with_position(matches: DataFrame) -> DataFrame:
    """Return the matches that can be located, with coordinates in degrees and a projected ``point`` in metres."""
    name_matches = matches.where(
        "stage != 'parcel' AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    name_matches = with_computed_columns(
        name_matches, point=albers.project("latitude", "longitude")
    )
    parcels = (
        matches.where("stage = 'parcel'")
        .drop("latitude", "longitude")
        .withColumnRenamed("shape", "geometry")
    )
    parcel_matches = features.with_lat_lon(
        features.with_representative_point(features.filter_usable(parcels))
    )
    columns = [
        "authorization_id",
        "stage AS match_type",
        "record_ord",
        "latitude",
        "longitude",
    ]
    point_expr = "struct(point.x, point.y) AS point"
    return name_matches.selectExpr(*columns, point_expr).unionByName(
        parcel_matches.selectExpr(*columns, point_expr)
    )


def authorization_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the three stages into one point, region and district per authorization.

    Match priority is exact, then fuzzy, then parcel. Ties are broken by record order, then district order.
    """
    matches, districts = run_concurrently(
        spark,
        lambda: _with_position(geocode_cascade(spark, data_dir)),
        lambda: index_boundaries(read_table(spark, data_dir, "boundaries"), "district"),
    )
    fallbacks = read_table(spark, data_dir, "authorizations").selectExpr(
        "authorization_id", "'none' AS match_type"
    )
    candidates = (
        districts.holding(matches)
        .drop("point")
        .unionByName(fallbacks, allowMissingColumns=True)
    )
    order = [
        "array_position(array('exact', 'fuzzy', 'parcel', 'none'), match_type)",
        "record_ord",
        "boundary_ord",
    ]
    best_matches = first_per_key(
        candidates.where("authorization_id IS NOT NULL"), ["authorization_id"], order
    )
    return best_matches.drop("boundary_ord")
