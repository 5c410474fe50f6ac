"""The three-stage geocoder for records with a free-text ``project_location``."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from landloom.functions import text
from landloom.operators.fuzzy_join import FuzzyIndex
from landloom.operators.lookup import Lookup
from landloom.operators.picking import first_per_key
from landloom.plans.geocoding.gazetteer import MAX_DISTANCE, summarize_places
from landloom.sources.json_files import read_records
from landloom.workspace import materialize, run_concurrently

# Schema of an authorization in an exported JSON record file.
RECORD_SCHEMA = """AUTHORIZATION_ID bigint, PROJECT_LOCATION string, PROJECT_ID bigint,
    AUTHORIZATION_TYPE string, ATS_REGION_NAME string, RECEIVED_DATE date"""

# Sort order for an authorization's fuzzy candidates, best first.
CANDIDATE_ORDER = ["distance", "record_ord", "place_name"]


class GeocodingResult(NamedTuple):
    """The results of the three stages, each retaining all input columns."""

    exact: DataFrame
    fuzzy: DataFrame
    parcel: DataFrame

    def stacked(self, *extra_columns: str) -> DataFrame:
        """Union the three results, labelled by ``stage``, passing through any ``extra_columns``."""
        matches = self.exact.unionByName(
            self.fuzzy, allowMissingColumns=True
        ).unionByName(self.parcel, allowMissingColumns=True)
        return matches.selectExpr(
            "match_type AS stage",
            "record_ord",
            "authorization_id",
            "project_location",
            "place_name",
            "latitude",
            "longitude",
            "jaro_winkler",
            "pid",
            "shape",
            *extra_columns,
        )


def build_place_lookup(place_names: DataFrame) -> Lookup:
    """Build a lookup from each non-null ``place_name`` to the ``latitude`` and ``longitude`` of its first row."""
    summary = summarize_places(place_names.where("geographical_name IS NOT NULL"))
    return Lookup.of(
        summary.selectExpr(
            "geographical_name AS place_name",
            "first_lat AS latitude",
            "first_lon AS longitude",
        )
    )


def build_fuzzy_index(
    place_names: DataFrame, max_distance: float = MAX_DISTANCE
) -> FuzzyIndex:
    """Index the gazetteer's names for fuzzy matching on ``place_name``."""
    return FuzzyIndex(
        place_names.selectExpr("geographical_name AS place_name"),
        "place_name",
        max_distance,
    )


def match_exactly(records: DataFrame, place_lookup: Lookup) -> DataFrame:
    """Return the records whose location exactly matches the name of a place with a non-null latitude."""
    keyed = records.selectExpr("*", "project_location AS place_name")
    return (
        place_lookup.join(keyed, "place_name")
        .where("latitude IS NOT NULL")
        .selectExpr("*", "'exact' AS match_type")
    )


def exclude_matched_authorizations(records: DataFrame, matched: DataFrame) -> DataFrame:
    """Anti-join ``records`` against ``matched`` on ``authorization_id``, using null-safe equality."""
    return Lookup.of(matched.select("authorization_id").distinct()).join(
        records, "authorization_id", "anti", null_safe=True
    )


def find_fuzzy_candidates(
    records: DataFrame, fuzzy_index: FuzzyIndex, place_lookup: Lookup
) -> DataFrame:
    """Join records to all similarly named places, adding ``distance``; each distinct text is scored only once."""
    candidates = Lookup.of(
        place_lookup.join(fuzzy_index.match(records, "project_location"), "place_name")
    )
    return candidates.join(records, "project_location")


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each authorization's best candidate, renaming ``distance`` to ``jaro_winkler`` as dashboards expect."""
    best = first_per_key(candidates, ["authorization_id"], CANDIDATE_ORDER)
    return best.withColumnRenamed("distance", "jaro_winkler").selectExpr(
        "*", "'fuzzy' AS match_type"
    )


def with_parcel_id(records: DataFrame) -> DataFrame:
    """Keep records that reference a parcel and add ``raw_id``, ``clean_id``, ``nine_characters`` and ``pid``."""
    return (
        records.where(text.mentions_parcel("project_location"))
        .selectExpr("*", f"{text.extract_raw_parcel_id('project_location')} AS raw_id")
        .selectExpr("*", "replace(raw_id, '-') AS clean_id")
        .selectExpr(
            "*",
            f"length(clean_id) = {text.PARCEL_ID_LENGTH} AS nine_characters",
            f"{text.parse_parcel_number('clean_id')} AS pid",
        )
    )


def match_parcels(records: DataFrame, parcels: DataFrame) -> DataFrame:
    """Left-join records that have a parcel ID of valid length to that parcel's first ``shape``.

    Few parcels are ever referenced, so a semi-join limits the shuffle to their shapes.
    """
    parcel_records = (
        with_parcel_id(records)
        .where("nine_characters")
        .drop("raw_id", "clean_id", "nine_characters")
    )
    referenced_parcels = Lookup.of(parcel_records.select("pid").distinct()).join(
        parcels, "pid", "semi"
    )
    shape_lookup = Lookup.of(
        first_per_key(referenced_parcels, ["pid"], ["src_ord"]).select("pid", "shape")
    )
    return shape_lookup.join(parcel_records, "pid", "left").selectExpr(
        "*", "'parcel' AS match_type"
    )


@dataclass(eq=False)
class Geocoder:
    """Geocoder backed by a gazetteer and a parcel layer; name lookups are built lazily and reused across calls."""

    place_names: DataFrame
    parcels: DataFrame
    max_distance: float = MAX_DISTANCE

    @cached_property
    def _places(self) -> Lookup:
        return build_place_lookup(self.place_names)

    @cached_property
    def _spellings(self) -> FuzzyIndex:
        return build_fuzzy_index(self.place_names, self.max_distance)

    def geocode(self, records: DataFrame) -> GeocodingResult:
        """Match by exact name, then run both fuzzy and parcel matching on the unmatched records.

        ``records`` must have a unique ``record_ord``, an ``authorization_id`` and a ``project_location``.
        One exact match excludes all records of its authorization from the later stages.
        """
        unmatched, fuzzy_index = run_concurrently(
            records.sparkSession,
            lambda: materialize(
                exclude_matched_authorizations(
                    records, match_exactly(records, self._places)
                )
            ),
            lambda: self._spellings,
        )
        fuzzy_matches, parcel_matches = run_concurrently(
            records.sparkSession,
            lambda: select_best_candidates(
                find_fuzzy_candidates(unmatched, fuzzy_index, self._places)
            ),
            lambda: match_parcels(unmatched, self.parcels),
        )
        return GeocodingResult(
            match_exactly(records, self._places), fuzzy_matches, parcel_matches
        )

    def geocode_json(
        self, spark: SparkSession, path: str, schema: str = RECORD_SCHEMA
    ) -> GeocodingResult:
        """Run :meth:`geocode` on records exported as JSON files, ordered by file and position."""
        return self.geocode(
            read_records(spark, path, schema).withColumn(
                "record_ord", struct("file_id", "position")
            )
        )
