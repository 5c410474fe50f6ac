"""Enrich permits with a region, district and coordinates.

Geometry operations run on the shape tables, once per shape. Only a point and a few attributes per
shape are joined to the much larger permit table, so the geometry cost is independent of how many
permits reference a shape, and geometries are never shuffled with permits.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landloom.functions import shapes, text
from landloom.functions.sqltext import quoted
from landloom.operators import features
from landloom.operators.boundary_index import BoundaryIndex
from landloom.operators.lookup import Lookup
from landloom.operators.pattern_join import PatternIndex
from landloom.plans.geocoding.gazetteer import summarize_places
from landloom.plans.mapping.boundaries import index_boundaries
from landloom.sources.stored import Batch, StoredTable
from landloom.workspace import materialize, run_concurrently, repartition_if_skewed

LOCATION_COLUMNS = ["nr_region", "nr_district", "latitude", "longitude"]

# Use the containing district and its region, falling back to the declared region with no district.
AREA_EXPRS = [
    "coalesce(district.nr_region, ats_region_name) AS nr_region",
    "district.nr_district",
]

# Use the chosen shape's point, falling back to the mean coordinates of the matched place name.
COORDINATE_EXPRS = [
    "coalesce(chosen.latitude, average_lat) AS latitude",
    "coalesce(chosen.longitude, average_lon) AS longitude",
]


def index_place_patterns(place_names: DataFrame) -> PatternIndex:
    """Index each ``geographical_name`` as a pattern, with its ``average_lat`` and ``average_lon``."""
    return PatternIndex(
        summarize_places(place_names).select(
            "geographical_name", "average_lat", "average_lon"
        ),
        "geographical_name",
    )


def union_keyed_shapes(harvest_shapes: DataFrame, road_shapes: DataFrame) -> DataFrame:
    """Union and parse the harvest and road shapes that have a join key: ``hva_skey`` or lowercase ``guid``."""
    harvest = harvest_shapes.where("hva_skey IS NOT NULL").select(
        "hva_skey", "src_ord", "geometry"
    )
    roads = road_shapes.where("road_section_guid IS NOT NULL").selectExpr(
        "lower(road_section_guid) AS guid", "src_ord", "geometry"
    )
    parsed = features.with_shape(
        repartition_if_skewed(harvest.unionByName(roads, allowMissingColumns=True)),
        spread=False,
    )
    return parsed.selectExpr(
        "hva_skey",
        "guid",
        "src_ord",
        "shape",
        "shape.kind",
        f"{shapes.is_non_empty('shape')} AS usable",
    )


def with_coordinates(shapes_df: DataFrame) -> DataFrame:
    """Add the ``latitude`` and ``longitude`` of each shape's representative point."""
    return features.with_lat_lon(features.with_representative_point(shapes_df)).drop(
        "point"
    )


def with_districts(shapes_df: DataFrame, district_index: BoundaryIndex) -> DataFrame:
    """Replace ``shape`` with an array of the ``districts`` that fully contain it."""
    joined = district_index.containing(shapes_df)
    district_expr = (
        "IF(boundary_ord IS NULL, NULL, struct(boundary_ord, nr_region, nr_district))"
    )
    return joined.groupBy(*shapes_df.drop("shape").columns).agg(
        expr(f"collect_list({district_expr}) AS districts")
    )


class ShapeLinks:
    """Lookup for joining shape attributes from :func:`union_keyed_shapes` to permits."""

    def __init__(self, shapes_df: DataFrame):
        attributes = ", ".join(
            column
            for column in shapes_df.columns
            if column not in ("hva_skey", "guid", "shape")
        )
        self._known = Lookup.of(
            shapes_df.selectExpr("hva_skey", "guid", f"struct({attributes}) AS facts")
        )

    def attach(self, permits: DataFrame) -> DataFrame:
        """Left join each permit to every ``harvest`` shape and ``road`` shape it references.

        An unmatched side is null. The ``chosen`` shape is the harvest shape if its WKT parses,
        even as EMPTY, and otherwise the road shape.
        """
        if self._known.is_broadcast:
            return self._linked(permits)
        # Run both joins on the distinct keys so that the wide permit rows are shuffled only once.
        join_keys = ["hva_skey", "road_section_guid"]
        return Lookup.per_key(permits, join_keys, self._linked).join(
            permits, join_keys, null_safe=True
        )

    def _linked(self, permits: DataFrame) -> DataFrame:
        harvest_lookup = self._known.narrowed(
            "hva_skey", "facts AS harvest", where="hva_skey IS NOT NULL"
        )
        road_lookup = self._known.narrowed(
            "guid", "facts AS road", where="guid IS NOT NULL"
        )
        joined = road_lookup.join(
            harvest_lookup.join(permits, "hva_skey", "left"),
            {"guid": text.guid_hex("road_section_guid")},
            "left",
        )
        return joined.selectExpr(
            "*", "IF(harvest.kind IS NULL, road, harvest) AS chosen"
        )

    def attach_with_district(self, permits: DataFrame) -> DataFrame:
        """Like :meth:`attach`, with one row per ``district`` containing the chosen shape (null if none does)."""
        return self.attach(permits).selectExpr(
            "*", "explode_outer(chosen.districts) AS district"
        )


@dataclass(eq=False)
class PermitLocator:
    """Locate permits using shape, boundary and gazetteer lookups that are built lazily and reused across batches."""

    harvest_shapes: DataFrame
    road_shapes: DataFrame
    boundaries: DataFrame
    place_names: DataFrame

    @cached_property
    def _shapes(self) -> ShapeLinks:
        shapes_df, district_index = run_concurrently(
            self.boundaries.sparkSession,
            lambda: with_coordinates(
                union_keyed_shapes(self.harvest_shapes, self.road_shapes)
            ),
            lambda: index_boundaries(self.boundaries, "district"),
        )
        return ShapeLinks(with_districts(shapes_df, district_index))

    @cached_property
    def _places(self) -> PatternIndex:
        return index_place_patterns(self.place_names)

    def trace(self, permits: DataFrame) -> DataFrame:
        """Return the rows of :meth:`locate` along with their matched shapes, district and place name."""
        permits_with_shapes, place_joiner = run_concurrently(
            permits.sparkSession,
            lambda: self._shapes.attach_with_district(permits),
            lambda: self._places.joiner_for(permits, "location"),
        )
        return place_joiner.join(permits_with_shapes, "location", "left").selectExpr(
            "*", *AREA_EXPRS, *COORDINATE_EXPRS
        )

    def locate(self, permits: DataFrame) -> DataFrame:
        """Add ``nr_region``, ``nr_district``, ``latitude`` and ``longitude`` to permits.

        The district must fully contain the shape. The region comes from the district, falling back to
        the declared region. Coordinates come from the shape, falling back to the place name that
        ``location`` matches. Multiple matching shapes, districts or names produce multiple rows per
        permit; an unmatched permit keeps a single row.
        """
        return self.trace(permits).selectExpr(
            *map(quoted, permits.columns), *LOCATION_COLUMNS
        )


def locate_permits(
    permits: DataFrame,
    harvest_shapes: DataFrame,
    road_shapes: DataFrame,
    boundaries: DataFrame,
    place_names: DataFrame,
) -> DataFrame:
    """Locate a single batch of permits; see :meth:`PermitLocator.locate`."""
    return PermitLocator(harvest_shapes, road_shapes, boundaries, place_names).locate(
        permits
    )


def update_located_permits(
    target_table: StoredTable,
    batch: Batch,
    *,
    new_permits: DataFrame,
    new_harvest_shapes: DataFrame,
    permits: DataFrame,
    harvest_shapes: DataFrame,
    road_shapes: DataFrame,
    boundaries: DataFrame,
    place_names: DataFrame,
) -> None:
    """Incrementally update a stored result of :func:`locate_permits`. Idempotent per ``batch``.

    ``permits`` and ``harvest_shapes`` are the inputs before this batch. Only new permits and permits
    that reference a new shape are located, using only the shapes they reference.
    """
    if target_table.has(batch):
        return
    changed_keys = Lookup.of(new_harvest_shapes.select("hva_skey").dropna().distinct())
    affected = materialize(
        changed_keys.join(permits, "hva_skey", "semi").unionByName(new_permits)
    )
    shape_keys = Lookup.of(
        affected.selectExpr(
            "hva_skey", f"{text.guid_hex('road_section_guid')} AS guid"
        ).distinct()
    )
    updates = locate_permits(
        affected,
        shape_keys.narrowed("hva_skey").join(
            harvest_shapes.unionByName(new_harvest_shapes), "hva_skey", "semi"
        ),
        shape_keys.narrowed("guid").join(
            road_shapes, {"guid": "lower(road_section_guid)"}, "semi"
        ),
        boundaries,
        place_names,
    )
    target_table.substitute(changed_keys.rows, updates, batch)
