"""An exact similarity join on Jaro distance that prunes candidate pairs before scoring them.

A *token* is a character with its occurrence number, such as the second 'e'. If two strings of
lengths a and b have u and v unshared tokens, their distance is at least (u/a + v/b) / 3. With tokens
sorted in one global order, rarest first, the first two shared tokens of similar strings therefore fall
in a short prefix of both lists (the prefix filter of Wang, Li and Feng, "Can we beat the prefix
filtering?", SIGMOD 2012). Pairs of prefix tokens form the join key, and a 64-bit bitmap of each
string's tokens then gives lower bounds for u and v. Neither filter produces false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from landloom.functions.sqltext import with_computed_columns, let, quoted
from landloom.functions.text import jaro_distance
from landloom.operators.lookup import Lookup

# Only the most frequent tokens are ranked. The rest are all rare, so their relative order doesn't matter.
_RANKED_TOKENS = 128
_CODE_POINTS = 0x110000

# Longer strings are keyed on single tokens: they generate too many pairs, and few names are that long anyway.
_LONG_TEXT_LENGTH = 40


def _tokenize(text_expr: str) -> str:
    return let(
        f"transform(_codes, (_code, _at) -> _code + {_CODE_POINTS}L * (_at + 1 - array_position(_codes, _code)))",
        _codes=f"sort_array(transform(array_remove(split(lower({text_expr}), ''), ''), _character -> ascii(_character)))",
    )


def _signed(ranked_df: DataFrame, by_pairs: str, singly: str) -> DataFrame:
    """Explode each prefix into ``first``, ``second`` token pairs, with the number of tokens ``skipped``.

    Rows matching ``by_pairs`` produce pairs. Rows matching ``singly`` produce single tokens, with a null ``second``.
    """
    pair_structs = """transform(slice(front, 2, size(front)), (_second, _at) ->
        named_struct('second', _second, 'skipped', _at, 'firsts', _at + 1))"""
    single_struct = (
        "named_struct('second', bigint(NULL), 'skipped', 0, 'firsts', size(front) - 1)"
    )
    second_tokens = f"concat(IF({by_pairs}, {pair_structs}, array()), IF({singly}, array({single_struct}), array()))"
    return ranked_df.selectExpr("*", f"inline({second_tokens})").selectExpr(
        "*", "explode(slice(front, 1, firsts)) AS first"
    )


class FuzzyIndex:
    """A case-insensitive index for finding all names within ``max_distance`` of a string."""

    def __init__(self, names: DataFrame, name_col: str, max_distance: float):
        """Index the distinct non-null values of ``name_col``."""
        if not 0 <= max_distance < 1 / 3:
            raise ValueError(
                "max_distance must be at least 0 and below 1/3, where nearly all texts match"
            )
        self._name = name_col
        self._max_distance = max_distance
        self._slack = 3 * max_distance + 1e-9
        self._least_ratio = 1 - self._slack
        distinct_names = _select_distinct_texts(names, name_col)
        token_stats = (
            distinct_names.selectExpr(
                f"explode({_tokenize('text')}) AS token", "length(lower(text)) AS size"
            )
            .rollup("token")
            .agg(expr("count(*) AS uses"), expr("max(size) AS longest"))
            .orderBy(desc("uses"), "token")
            .limit(_RANKED_TOKENS + 1)
            .collect()
        )
        self._longest = max((row.longest for row in token_stats), default=0)
        self._common_tokens = [
            row.token for row in token_stats if row.token is not None
        ]
        ranked_df = self._ranked(distinct_names, "name")
        signatures = _signed(
            ranked_df,
            by_pairs=f"name_size * {self._least_ratio}D <= {_LONG_TEXT_LENGTH}",
            singly=f"name_size >= {self._least_ratio * _LONG_TEXT_LENGTH}D",
        )
        index_df = signatures.selectExpr(
            "name",
            "name_size",
            "name_summary",
            "xxhash64(first, second, skipped) AS signature",
        )
        self._signatures = Lookup.of(index_df)

    def _ranked(self, texts: DataFrame, side: str) -> DataFrame:
        """Return each string with its token count, token bitmap and prefix tokens (``front``), rarest first.

        Two sentinel tokens are appended to every token list so that even the shortest string has a pair.
        """
        common_tokens = (
            f"CAST(array({', '.join(map(str, self._common_tokens))}) AS array<bigint>)"
        )
        rarity = let(
            f"IF(_rank > 0, _rank, _token + {_RANKED_TOKENS + 1})",
            _rank=f"array_position({common_tokens}, _token)",
        )
        tokens = (
            f"sort_array(transform({_tokenize('text')}, _token -> {rarity}), false)"
        )
        return with_computed_columns(texts, tokens=tokens).selectExpr(
            f"text AS {side}",
            f"greatest(size(tokens), 1) AS {side}_size",
            f"aggregate(tokens, 0L, (_bits, _token) -> _bits | shiftleft(1L, int(_token % 64))) AS {side}_summary",
            f"slice(concat(tokens, array(0L, -1L)), 1, int(size(tokens) * {self._slack}D) + 2) AS front",
        )

    def match(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per distinct ``text_col`` value and matching name, with their ``distance``."""
        length_filtered_df = df.where(
            f"length(lower({quoted(text_col)})) * {self._least_ratio}D <= {self._longest}"
        )
        ranked_df = self._ranked(
            _select_distinct_texts(length_filtered_df, text_col), "text"
        )
        signatures = _signed(
            ranked_df,
            by_pairs=f"text_size <= {_LONG_TEXT_LENGTH}",
            singly=f"text_size > {_LONG_TEXT_LENGTH}",
        )
        # Skipped tokens count as unshared, so the more the input string skips, the fewer a name may skip.
        remaining_slack = f"greatest(0D, {self._slack}D - skipped / text_size)"
        max_skipped = f"int(least({self._longest}, {remaining_slack} * (text_size - skipped) / (1D - {remaining_slack})))"
        probes = signatures.selectExpr(
            "*",
            f"explode(sequence(0, IF(second IS NULL, 0, {max_skipped}))) AS allowed",
        )
        candidate_filter = f"""bit_count(text_summary & ~name_summary) / text_size
            + bit_count(name_summary & ~text_summary) / name_size <= {self._slack}D
            AND least(text_size, name_size) >= {self._least_ratio}D * greatest(text_size, name_size)"""
        candidates = self._signatures.join(
            probes,
            {"signature": "xxhash64(first, second, allowed)"},
            where=candidate_filter,
        )
        return (
            _deduplicate_and_repartition(candidates.select("text", "name"))
            .withColumn("distance", jaro_distance("text", "name"))
            .where(f"distance <= {self._max_distance}D")
            .toDF(text_col, self._name, "distance")
        )


def _select_distinct_texts(df: DataFrame, column: str) -> DataFrame:
    return _deduplicate_and_repartition(
        df.selectExpr(f"{quoted(column)} AS text").where("text IS NOT NULL")
    )


def _deduplicate_and_repartition(df: DataFrame) -> DataFrame:
    """Deduplicate and repartition across all cores: Spark sizes tasks by bytes, but these small rows are CPU-heavy."""
    return df.distinct().repartition(df.sparkSession.sparkContext.defaultParallelism)
