"""Dashboard datasets for located permits. Each job runs only the geolocation steps it needs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, year

from landloom.functions import sphere, text
from landloom.operators.lookup import Lookup
from landloom.operators.pattern_join import PatternIndex
from landloom.plans.mapping.boundaries import index_boundaries
from landloom.plans.permits import locator
from landloom.plans.permits.locations import read_keyed_shapes, read_map_tables
from landloom.sources.datasets import read_table
from landloom.sources.stored import publish
from landloom.workspace import materialize, run_concurrently

ZOOM_LEVELS = (6, 9, 12)


def _read_permits_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "permits").where("permit_id IS NOT NULL")


def _load_place_pattern_index(spark: SparkSession, data_dir: str) -> PatternIndex:
    return locator.index_place_patterns(read_table(spark, data_dir, "place_names"))


def _build_distinct_shape_links(shapes_df: DataFrame) -> locator.ShapeLinks:
    """Build shape links for distinct permit counts, deduplicating each key's attributes to limit join fan-out."""
    return locator.ShapeLinks(shapes_df.drop("src_ord", "shape").distinct())


def _read_permits_with_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    district_index = index_boundaries(
        read_table(spark, data_dir, "boundaries"), "district"
    )
    links = _build_distinct_shape_links(
        locator.with_districts(read_keyed_shapes(spark, data_dir), district_index)
    )
    return links.attach_with_district(_read_permits_with_id(spark, data_dir))


def permit_map_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the output of the location joins to one map pin per permit.

    Shape coordinates take precedence over place name coordinates. Ties are broken by harvest shape,
    road shape, district, name and region, ascending with nulls last.
    """
    candidates = locator.PermitLocator(**read_map_tables(spark, data_dir)).trace(
        _read_permits_with_id(spark, data_dir)
    )
    priority = "CASE WHEN chosen.usable THEN 0 WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1 ELSE 2 END"
    # If the shape supplies both coordinates and region, the name can't affect the pin, so avoid shuffling it.
    resolved = "chosen.latitude IS NOT NULL AND chosen.longitude IS NOT NULL AND district.nr_region IS NOT NULL"
    name_expr = f"IF({resolved}, NULL, geographical_name)"
    tiebreakers = (
        "harvest.src_ord",
        "road.src_ord",
        "district.boundary_ord",
        "name",
        "nr_region",
    )
    nulls_last = ", ".join(f"{column} IS NULL, {column}" for column in tiebreakers)
    pin_expr = f"min(struct(grade, {nulls_last}, nr_district, latitude, longitude))"
    return (
        candidates.selectExpr("*", f"{priority} AS grade", f"{name_expr} AS name")
        .groupBy("permit_id")
        .agg(expr(f"{pin_expr} AS pin"), expr("count(*) AS candidate_rows"))
        .selectExpr(
            "permit_id",
            "array('shape', 'name', 'none')[pin.grade] AS located_by",
            "pin.nr_region",
            "pin.nr_district",
            "IF(pin.grade < 2, pin.latitude, NULL) AS latitude",
            "IF(pin.grade < 2, pin.longitude, NULL) AS longitude",
            "candidate_rows",
        )
    )


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the permits located by shape, by name or not at all, per source system and year.

    Shapes are pre-aggregated by join key, which avoids fan-out and computes no coordinates. Permits
    are scanned once and pre-aggregated by their grouping columns and join keys.
    """
    shape_flags = (
        read_keyed_shapes(spark, data_dir)
        .groupBy("hva_skey", "guid")
        .agg(
            expr("max(usable) AS has_point"),
            expr("max(kind IS NULL) AS defers_to_road"),
        )
    )
    group_cols = ["source_system_acronym", "received_year"]
    permits = read_table(spark, data_dir, "permits").withColumn(
        "received_year", year("received_date")
    )
    shape_lookup, place_index, permit_counts = run_concurrently(
        spark,
        lambda: Lookup.of(shape_flags),
        lambda: _load_place_pattern_index(spark, data_dir),
        lambda: materialize(
            permits.groupBy(
                *group_cols, "hva_skey", "road_section_guid", "location"
            ).count()
        ),
    )
    matches = place_index.matches(
        permit_counts.select("location").distinct(), "location"
    )
    geocoded = matches.where("average_lat IS NOT NULL AND average_lon IS NOT NULL")
    name_lookup = Lookup.of(
        geocoded.selectExpr("location", "true AS has_name").distinct()
    )
    harvest_lookup = shape_lookup.narrowed("hva_skey", "has_point", "defers_to_road")
    road_lookup = shape_lookup.narrowed("guid", "has_point AS road_has_point")
    permit_counts = harvest_lookup.join(
        name_lookup.join(permit_counts, "location", "left"), "hva_skey", "left"
    )
    located_by = """CASE WHEN has_point OR (road_has_point AND defers_to_road IS NOT FALSE) THEN 'shape'
        WHEN has_name THEN 'name' END"""
    return (
        road_lookup.join(
            permit_counts, {"guid": text.guid_hex("road_section_guid")}, "left"
        )
        .selectExpr(*group_cols, "count", f"{located_by} AS located_by")
        .groupBy(*group_cols)
        .agg(
            expr("sum(count) AS permit_rows"),
            expr("sum(IF(located_by = 'shape', count, 0)) AS by_shape"),
            expr("sum(IF(located_by = 'name', count, 0)) AS by_name"),
            expr("sum(IF(located_by IS NULL, count, 0)) AS unlocated"),
        )
        .selectExpr("*", "(by_shape + by_name) / permit_rows AS located_share")
    )


def region_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count permits by declared region and the region that contains their shapes."""
    declared = text.normalize_label("ats_region_name")
    computed = text.normalize_label("district.nr_region")
    return (
        _read_permits_with_districts(spark, data_dir)
        .where("ats_region_name IS NOT NULL AND district IS NOT NULL")
        .groupBy(
            expr(f"{declared} AS declared_region"),
            expr(f"{computed} AS computed_region"),
        )
        .agg(expr("count(DISTINCT permit_id) AS permit_count"))
        .selectExpr(
            "*",
            "declared_region = computed_region AS agrees",
            "permit_count / sum(permit_count) OVER (PARTITION BY declared_region) AS share_of_declared",
        )
    )


def permit_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up permit counts by region, district and business area, counting distinct permits in each subtotal.

    ``level`` is the number of those three columns that a row is grouped by.
    """
    group_cols = ["nr_region", "nr_district", "business_area"]
    rollup_exprs = [
        f"IF(level > {depth}, {column}, NULL) AS {column}"
        for depth, column in enumerate(group_cols)
    ]
    return (
        _read_permits_with_districts(spark, data_dir)
        .selectExpr("*", *locator.AREA_EXPRS)
        .selectExpr(
            *group_cols,
            "permit_id",
            "app_decision_date",
            f"explode(sequence(0, {len(group_cols)})) AS level",
        )
        .groupBy("level", *map(expr, rollup_exprs), "permit_id")
        .agg(expr("max(app_decision_date IS NULL) AS undecided"))
        .groupBy("level", *group_cols)
        .agg(
            expr("count(*) AS permit_count"),
            expr("count_if(undecided) AS undecided_count"),
        )
    )


def permit_map_tiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count located permits per web map tile and write the counts partitioned by zoom level."""
    permits = _read_permits_with_id(spark, data_dir)
    links, place_lookup = run_concurrently(
        spark,
        lambda: _build_distinct_shape_links(
            locator.with_coordinates(read_keyed_shapes(spark, data_dir))
        ),
        lambda: _load_place_pattern_index(spark, data_dir).lookup_for(
            permits, "location"
        ),
    )
    tile_x = sphere.tile_x("longitude", "zoom")
    tile_y = sphere.tile_y("latitude", "zoom")
    tiles = (
        place_lookup.join(links.attach(permits), "location", "left")
        .selectExpr("permit_id", *locator.COORDINATE_EXPRS)
        .where("latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180")
        .selectExpr("*", f"explode(array{ZOOM_LEVELS}) AS zoom")
        .groupBy("zoom", expr(f"{tile_x} AS tile_x"), expr(f"{tile_y} AS tile_y"))
        .agg(expr("count(DISTINCT permit_id) AS permit_count"))
    )
    return publish(tiles, output_dir, "permit_tiles", partition_by=("zoom",))
