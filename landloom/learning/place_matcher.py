"""Match misspelt locations to gazetteer places using a trained model instead of a fixed threshold.

A record's candidates are fuzzy matches for its text, names mentioned in that text, and its project's most
frequent places. Records that match a place name exactly provide the labels. Training corrupts their text with
typos, extra words or nulls, generates candidates as it does at inference time, and learns to identify the true
place from string similarity, declared region, project and name frequency.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.functions import text
from landloom.functions.sqltext import with_computed_columns, let
from landloom.learning.models import save_model
from landloom.operators.lookup import Lookup
from landloom.operators.phrase_join import find_mentions
from landloom.operators.picking import first_per_key
from landloom.plans.geocoding.geocoder import build_fuzzy_index
from landloom.plans.geocoding.texts import RELAXED_MAX_DISTANCE, join_places_to_regions
from landloom.sources.datasets import read_table
from landloom.workspace import materialize, materialize_with, run_concurrently

# Features for scoring a candidate. Counts exclude the record's own exact mention to avoid label leakage.
_IS_OWN_MENTION = "int(place_name <=> project_location)"
MATCH_FEATURES = {
    "spelt_alike": "int(distance IS NOT NULL)",
    "spelling": "coalesce(distance, 0)",
    "behind_best": "coalesce(distance - least_distance, 0)",
    "rivals": "ln(coalesce(equally_close, 1))",
    "edits": "IF(distance IS NULL, 0, levenshtein(lower(text), lower(place_name)))",
    "in_text": "int(mentioned)",
    "outranked": "int(distance IS NULL AND (any_alike OR any_mentioned AND NOT mentioned))",
    "in_region": "int(fitting IS NOT NULL)",
    "no_region": "int(region IS NULL)",
    "popularity": f"log1p(coalesce(mentions, 0) - {_IS_OWN_MENTION})",
    "in_project": f"int(coalesce(project_mentions, 0) > {_IS_OWN_MENTION})",
}

# Fractions of training texts that get a first and a second typo, get extra words, are set to null, or have
# their true place removed from the candidates to simulate a place missing from the gazetteer.
_TYPO_RATES = (0.8, 0.3)
_EXTRA_WORDS_RATE = 0.15
_NULL_RATE = 0.15
_UNLISTED_RATE = 0.1

_BEST_PLACE = "min(struct(latitude + longitude IS NULL AS unplaced, src_ord AS place_ord, latitude, longitude))"


def _hash_bucket(salt: str, num_buckets: int | str) -> str:
    """Hash each record to a deterministic, pseudo-random bucket in ``[0, num_buckets)``."""
    return f"int(pmod(xxhash64(record_ord, '{salt}'), {num_buckets}))"


def _bernoulli_trial(salt: str, probability: float) -> str:
    return f"({_hash_bucket(salt, 1000)} < {1000 * probability})"


def _inject_typo(value: str, salt: str) -> str:
    """Delete, duplicate, transpose or substitute one character in ``value``."""
    char = f"substr({value}, _at, 1)"
    next_char = f"substr({value}, _at + 1, 1)"
    replacement = f"char(ascii('a') + {_hash_bucket(f'{salt} letter', 26)})"
    typos = f"array({next_char}, {char} || {char} || {next_char}, {next_char} || {char}, {replacement} || {next_char})"
    return let(
        f"left({value}, _at - 1) || {typos}[{_hash_bucket(f'{salt} kind', 4)}] || substr({value}, _at + 2)",
        _at=_hash_bucket(f"{salt} place", f"greatest(1, length({value}))") + " + 1",
    )


def _add_noisy_text(records: DataFrame) -> DataFrame:
    """Add a ``text`` column holding the record's location with up to two typos, with extra words, or set to null."""
    records = records.selectExpr("*", "project_location AS text")
    for i, rate in enumerate(_TYPO_RATES):
        salt = f"slip {i}"
        records = with_computed_columns(
            records,
            text=f"IF({_bernoulli_trial(salt, rate)}, {_inject_typo('text', salt)}, text)",
        )
    noisy_text = f"""CASE WHEN {_bernoulli_trial("blank", _NULL_RATE)} THEN NULL
        WHEN {_bernoulli_trial("wordy", _EXTRA_WORDS_RATE)} THEN 'a little way from ' || project_location ELSE text END"""
    return materialize(with_computed_columns(records, text=noisy_text))


def _build_aggregate_lookup(df: DataFrame, keys: list[str], agg_expr: str) -> Lookup:
    return Lookup.of(
        df.withColumnRenamed("geographical_name", "place_name")
        .groupBy(*keys)
        .agg(F.expr(agg_expr))
    )


class PlaceMatcher:
    """Generate and score candidate places using the gazetteer and exact mention counts from all ``records``."""

    def __init__(
        self, records: DataFrame, place_names: DataFrame, boundaries: DataFrame
    ):
        locations = records.selectExpr("project_location AS place_name", "project_id")
        region_keys = ["place_name", "region"]
        (
            self._spellings,
            self._first,
            self._fitting,
            self._mentions,
            self._project_mentions,
        ) = run_concurrently(
            records.sparkSession,
            lambda: build_fuzzy_index(place_names, RELAXED_MAX_DISTANCE),
            lambda: _build_aggregate_lookup(
                place_names, ["place_name"], f"{_BEST_PLACE} AS first"
            ),
            lambda: _build_aggregate_lookup(
                join_places_to_regions(place_names, boundaries),
                region_keys,
                f"{_BEST_PLACE} AS fitting",
            ),
            lambda: _build_aggregate_lookup(
                locations, ["place_name"], "count(*) AS mentions"
            ),
            lambda: _build_aggregate_lookup(
                locations, ["place_name", "project_id"], "count(*) AS project_mentions"
            ),
        )

    def _favourites(self) -> Lookup:
        """Return the two most frequently mentioned places per project.

        The second is a fallback for when a record's own mention is excluded.
        """
        places = self._first.join(
            self._project_mentions.rows.where("project_id IS NOT NULL"),
            "place_name",
            "semi",
        )
        rank = "row_number() OVER (PARTITION BY project_id ORDER BY project_mentions DESC, place_name) AS rank"
        return Lookup.of(places.selectExpr("*", rank).where("rank <= 2").drop("rank"))

    def _candidates(self, records: DataFrame) -> DataFrame:
        """Return one row per record and candidate place for its ``text``, with the ``MATCH_FEATURES`` columns."""
        window_exprs = (
            "min(distance) OVER (PARTITION BY text ORDER BY distance) AS least_distance",
            "count(*) OVER (PARTITION BY text ORDER BY distance) AS equally_close",
        )
        names = self._first.rows.selectExpr("place_name", "first.place_ord")
        fuzzy_matches, mentions, top_project_places = run_concurrently(
            records.sparkSession,
            lambda: Lookup.of(
                self._spellings.match(records, "text").selectExpr("*", *window_exprs)
            ).join(records, "text"),
            lambda: find_mentions(
                records, "record_ord", "text", names, "place_name", "place_ord"
            ),
            lambda: self._favourites().join(
                records, "project_id", where=f"project_mentions > {_IS_OWN_MENTION}"
            ),
        )
        candidates = (
            fuzzy_matches.unionByName(mentions, allowMissingColumns=True)
            .unionByName(top_project_places, allowMissingColumns=True)
            .groupBy("record_ord", "place_name")
            .agg(
                *[
                    F.min(column).alias(column)
                    for column in ("distance", "least_distance", "equally_close")
                ],
                F.expr("count(word_position) > 0 AS mentioned"),
            )
        )
        enriched_df = candidates.join(records, "record_ord").selectExpr(
            "*",
            "max(distance IS NOT NULL) OVER (PARTITION BY record_ord) AS any_alike",
            "max(mentioned) OVER (PARTITION BY record_ord) AS any_mentioned",
            f"{text.normalize_label('ats_region_name')} AS region",
        )
        enriched_df = self._fitting.join(enriched_df, ["place_name", "region"], "left")
        enriched_df = self._mentions.join(enriched_df, "place_name", "left")
        enriched_df = self._project_mentions.join(
            enriched_df, ["place_name", "project_id"], "left"
        )
        return enriched_df.selectExpr(
            "*", *[f"double({expr}) AS {name}" for name, expr in MATCH_FEATURES.items()]
        )

    def train(self, records: DataFrame) -> PipelineModel:
        """Train on records that match a place name exactly, falling back to string similarity if there are none."""
        candidates = self._candidates(
            _add_noisy_text(
                self._first.join(records, {"place_name": "project_location"}, "semi")
            )
        )
        labelled_df = candidates.selectExpr(
            "*", "double(place_name = project_location) AS label"
        )
        sampled_df = labelled_df.where(
            f"label = 0 OR NOT {_bernoulli_trial('unlisted', _UNLISTED_RATE)}"
        )
        train_df, metrics = materialize_with(
            sampled_df.select("label", *MATCH_FEATURES), count="count(*)"
        )
        if not metrics["count"]:
            fallback_sql = (
                "SELECT *, spelt_alike * (1 - spelling) / 2 AS prediction FROM __THIS__"
            )
            return PipelineModel([SQLTransformer(statement=fallback_sql)])
        stages = [
            VectorAssembler(inputCols=list(MATCH_FEATURES), outputCol="features"),
            GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-2),
        ]
        return Pipeline(stages=stages).fit(train_df)

    def match(self, records: DataFrame, model: PipelineModel) -> DataFrame:
        """Return each record's most likely place and its ``probability``, which is 1 for an exact name match.

        Among places with the same name, prefer the first in the declared region, then the first with coordinates.
        Records without a candidate are kept, with a null place and probability 0.
        """
        scored_df = model.transform(
            self._candidates(records.selectExpr("*", "project_location AS text"))
        )
        matches_df = self._first.join(scored_df, "place_name").selectExpr(
            "record_ord",
            "authorization_id",
            "project_location",
            "coalesce(fitting, first).place_ord AS place_ord",
            "place_name",
            "coalesce(fitting, first).latitude AS latitude",
            "coalesce(fitting, first).longitude AS longitude",
            "distance",
            "fitting IS NOT NULL AS in_declared_region",
            "IF(place_name = project_location, 1D, prediction) AS probability",
        )
        fallback_df = records.selectExpr(
            "record_ord", "authorization_id", "project_location", "0D AS probability"
        )
        order_by = [
            "place_name IS NULL",
            "-probability",
            "place_name != project_location",
            "place_name",
        ]
        return first_per_key(
            matches_df.unionByName(fallback_df, allowMissingColumns=True),
            ["record_ord"],
            order_by,
        )


def learned_place_matcher(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the gazetteer matching model, then apply it to every authorization."""
    records, *reference_tables = (
        read_table(spark, data_dir, name)
        for name in ("authorizations", "place_names", "boundaries")
    )
    matcher = PlaceMatcher(records, *reference_tables)
    model = matcher.train(records)
    save_model(spark, model, output_dir, "place_matcher_model")
    return matcher.match(records, model)
