"""Streaming queries that locate permits and geocode authorizations."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landloom.operators.merging import merge_by_key
from landloom.operators.picking import first_per_key
from landloom.plans.geocoding.geocoder import Geocoder, exclude_matched_authorizations
from landloom.plans.permits.locator import PermitLocator
from landloom.sources.stored import Batch, StoredTable
from landloom.streaming.feeds import Feed
from landloom.workspace import materialize


def locate_permit_stream(
    permits_df: DataFrame,
    locator: PermitLocator,
    locations_table: StoredTable,
    feed: Feed,
) -> StreamingQuery:
    """Locate incoming permits and append the results. The locator computes its geometry once, not per batch."""
    return feed.start(
        permits_df,
        lambda batch_df, batch: locations_table.append(locator.locate(batch_df), batch),
    )


def _merge_best_matches(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge the geocoding cascade's results for two record sets into the result for their union."""
    matches_df = stored.unionByName(arrived)
    exact_df = matches_df.where("stage = 'exact'")
    fuzzy_df = first_per_key(
        matches_df.where("stage = 'fuzzy'"),
        ["authorization_id"],
        ["jaro_winkler", "record_ord", "place_name"],
    )
    return exact_df.unionByName(
        exclude_matched_authorizations(
            fuzzy_df.unionByName(matches_df.where("stage = 'parcel'")), exact_df
        )
    )


def geocode_record_stream(
    records_df: DataFrame, geocoder: Geocoder, matches_table: StoredTable, feed: Feed
) -> StreamingQuery:
    """Incrementally maintain ``matches_table`` as the geocoder's combined result for all records so far.

    A later exact match removes its authorization's fuzzy and parcel rows, and a closer fuzzy match
    replaces the stored one. A superseded match can never be selected again, so old records aren't retained.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not matches_table.has(batch):
            merge_by_key(
                matches_table,
                materialize(geocoder.geocode(batch_df).stacked()),
                ["authorization_id"],
                _merge_best_matches,
                batch,
            )

    return feed.start(records_df, write_batch)
