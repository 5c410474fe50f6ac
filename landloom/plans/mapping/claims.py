"""Overlay analysis of the harvest layer: overlaps, parcel conflicts, footprints and openings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.functions import shapes, wkt
from landloom.operators import features, overlay
from landloom.operators.components import with_component_id, with_component_aggregates
from landloom.operators.dissolve import dissolve
from landloom.operators.lookup import Lookup
from landloom.operators.overlay import SHAPE_ID, distinct_shapes
from landloom.operators.picking import first_per_key
from landloom.plans.mapping.districts import MIN_AREA_M2
from landloom.sources.datasets import read_table
from landloom.workspace import materialize, run_concurrently


def harvest_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping pairs of valid polygons that belong to different harvest authorities."""
    harvest = read_table(spark, data_dir, "harvest_shapes").where(
        "hva_skey IS NOT NULL"
    )
    sole_holder = (
        "IF(min(hva_skey) = max(hva_skey), min(hva_skey), NULL) AS sole_holder"
    )
    # Deduplication has already distributed the geometry strings across partitions.
    polygons = features.filter_valid_polygons(
        distinct_shapes(harvest, sole_holder), spread=False
    )
    contested = overlay.contested_overlaps(polygons, "sole_holder").where(
        f"overlap_m2 > {MIN_AREA_M2}D"
    )
    claim_rows = harvest.selectExpr(
        f"{SHAPE_ID} AS shape_id", "hva_skey", "struct(src_ord, hva_skey) AS claim"
    )
    overlaps, claims, authorities = run_concurrently(
        spark,
        lambda: materialize(contested),
        lambda: Lookup.of(claim_rows),
        lambda: Lookup.of(
            claim_rows.selectExpr("shape_id AS b", "hva_skey AS rival").distinct()
        ),
    )
    # Join distinct authority keys before expanding to rows, so one authority's duplicate shapes are never paired.
    left_claims = claims.narrowed("shape_id AS a", "claim AS one").join(overlaps, "a")
    conflicts = authorities.join(
        left_claims, "b", where="IF(a = b, one.hva_skey < rival, one.hva_skey != rival)"
    )
    right_claims = claims.narrowed(
        "shape_id AS b", "hva_skey AS rival", "claim AS other"
    )
    return right_claims.join(conflicts, ["b", "rival"]).selectExpr(
        "least(one, other).src_ord AS src_ord_a",
        "greatest(one, other).src_ord AS src_ord_b",
        "least(one, other).hva_skey AS hva_skey_a",
        "greatest(one, other).hva_skey AS hva_skey_b",
        "overlap_m2",
    )


def harvest_parcel_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the land parcels that each harvest shape intersects, using each parcel's first shape."""
    harvest = read_table(spark, data_dir, "harvest_shapes")
    parcel_rows = (
        read_table(spark, data_dir, "parcels")
        .where("pid IS NOT NULL")
        .withColumnRenamed("shape", "geometry")
    )
    parcels = first_per_key(parcel_rows, ["pid"], ["src_ord"])
    layers = [features.filter_usable(distinct_shapes(df)) for df in (parcels, harvest)]
    pairs, harvest_lookup, parcel_lookup = run_concurrently(
        spark,
        lambda: materialize(overlay.find_intersecting_pairs(*layers)),
        lambda: Lookup.of(
            harvest.selectExpr(f"{SHAPE_ID} AS b", "src_ord", "hva_skey")
        ),
        lambda: Lookup.of(
            parcels.selectExpr(f"{SHAPE_ID} AS a", "pid", "src_ord AS parcel_ord")
        ),
    )
    return parcel_lookup.join(harvest_lookup.join(pairs, "b"), "a").select(
        "src_ord", "pid", "hva_skey", "parcel_ord"
    )


def dissolve_harvest_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each harvest authority's valid polygons into one footprint, so ``hva_skey`` is unique."""
    deduplicated = (
        read_table(spark, data_dir, "harvest_shapes")
        .where("hva_skey IS NOT NULL")
        .groupBy("hva_skey", "geometry")
        .agg(expr("count(*) AS shape_count"), expr("min(src_ord) AS src_ord"))
    )
    polygons = features.filter_valid_polygons(deduplicated).selectExpr(
        "*", f"shape_count * {shapes.area('shape')} AS summed_area_m2"
    )
    return dissolve(
        polygons, "hva_skey", "src_ord", ["shape_count", "summed_area_m2"]
    ).selectExpr(
        "hva_skey",
        "shape_count",
        "summed_area_m2",
        f"{wkt.write('shape.kind', 'shape.members')} AS footprint",
        f"least(summed_area_m2, {shapes.area('shape')}) AS footprint_area_m2",
    )


def harvest_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group harvest polygons that touch or overlap into contiguous openings, regardless of authority."""
    harvest = read_table(spark, data_dir, "harvest_shapes")
    polygons = materialize(
        features.filter_polygons(distinct_shapes(harvest)).select("shape_id", "shape")
    )
    openings = Lookup.of(
        with_component_id(
            polygons.select("shape_id"),
            "shape_id",
            overlay.build_intersection_edges(polygons),
        )
    )
    members = openings.join(
        harvest.selectExpr(f"{SHAPE_ID} AS shape_id", "src_ord", "hva_skey"), "shape_id"
    )
    return with_component_aggregates(
        members,
        "min(src_ord) AS opening_id",
        "count(*) AS shape_count",
        "count(DISTINCT hva_skey) AS authority_count",
    ).select("src_ord", "opening_id", "shape_count", "authority_count")
