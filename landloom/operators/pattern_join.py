"""A case-insensitive LIKE join implemented with equi-joins."""

from functools import cached_property

from pyspark.sql import DataFrame

from landloom.functions.sqltext import let, literal, quoted
from landloom.operators.lookup import Lookup, estimate_row_bytes
from landloom.workspace import materialize_with

_ANCHOR_LENGTH = 3

# A string's prefix and suffix each hash into one of this many buckets. A wildcard pattern is replicated to
# every bucket pair its anchor allows. Above _MAX_COPIES replicas, it is cheaper to match each distinct string once.
_HASH_BUCKETS = 16
_MAX_COPIES = 16 * _HASH_BUCKETS**2
_COPY_COUNT_EXPR = f"CASE left(_anchor, 1) WHEN '=' THEN 0 WHEN '~' THEN {_HASH_BUCKETS**2} ELSE {_HASH_BUCKETS} END"


def _like_pattern(name_expr: str) -> str:
    """Normalize escapes for Spark's LIKE, which only allows a backslash before ``%``, ``_`` or another backslash."""
    return rf"regexp_replace({name_expr}, r'(?s)(\\[%_\\])|\\(.)|(\\)', '$1$2$3$3')"


def _anchor(name_expr: str) -> str:
    """Build the literal that every match needs, tagged '=' (exact), '^' (prefix), '$' (suffix) or '~' (character)."""

    def to_literal_text(symbols: str) -> str:
        return f"""CASE WHEN NOT arrays_overlap({symbols}, array('%', '_'))
            THEN array_join(transform({symbols}, _symbol -> substr(_symbol, -1)), '') END"""

    prefix = f"slice(_symbols, 1, {_ANCHOR_LENGTH})"
    suffix = f"slice(_symbols, greatest(1, size(_symbols) - {_ANCHOR_LENGTH - 1}), {_ANCHOR_LENGTH})"
    inner_char = "array_max(transform(_symbols, _symbol -> IF(_symbol IN ('%', '_'), '', substr(_symbol, -1))))"
    pattern_anchor = let(
        f"coalesce('=' || {to_literal_text('_symbols')}, '^' || {to_literal_text(prefix)}, '$' || {to_literal_text(suffix)}, '~' || {inner_char})",
        _symbols=rf"regexp_extract_all({name_expr}, r'(?s)\\?.', 0)",
    )
    return rf"IF({name_expr} RLIKE r'[%_\\]', {pattern_anchor}, '=' || {name_expr})"


def _hash_bucket(text_expr: str) -> str:
    return f"pmod(hash({text_expr}), {_HASH_BUCKETS})"


def _candidate_buckets(anchor_type: str) -> str:
    """Return the anchor's bucket if it is of ``anchor_type``, otherwise all buckets, as that end is unconstrained."""
    return f"IF(startswith(_anchor, '{anchor_type}'), array({_hash_bucket('substr(_anchor, 2)')}), sequence(0, {_HASH_BUCKETS - 1}))"


class PatternIndex:
    """An index of names treated as case-insensitive LIKE patterns that must match an entire string.

    ``%`` matches any sequence of characters, ``_`` matches one, and a backslash escapes the next character;
    a lone trailing backslash is literal. Each name is indexed by an anchor that every match must contain:
    the whole name if it has no wildcard, else its literal prefix, else its literal suffix, else its
    lexicographically greatest literal character. Each distinct string probes the index with its own anchors.
    """

    def __init__(self, names: DataFrame, name_col: str):
        """Index the distinct values of ``name_col``; matches include all columns of ``names``."""
        index_df = names.where(f"{quoted(name_col)} IS NOT NULL").selectExpr(
            "struct(*) AS entry", f"lower({quoted(name_col)}) AS _lowered"
        )
        index_df = index_df.selectExpr(
            f"{_anchor('_lowered')} AS _anchor",
            f"{_like_pattern('_lowered')} AS _pattern",
            "entry AS _entry",
        )
        index_df, metrics = materialize_with(
            index_df,
            size_bytes=f"coalesce(sum({estimate_row_bytes(index_df)}), 0L)",
            copies=f"coalesce(sum({_COPY_COUNT_EXPR}), 0L)",
            copied_bytes=f"coalesce(sum({_COPY_COUNT_EXPR} * {estimate_row_bytes(index_df)}), 0L)",
            inner_anchors="collect_set(IF(startswith(_anchor, '~'), _anchor, NULL))",
        )
        self._filed = Lookup(index_df, metrics["size_bytes"])
        self._inner_anchors = sorted(metrics["inner_anchors"])
        self._copies = metrics["copies"]
        self._copied_bytes = metrics["copied_bytes"]

    @cached_property
    def _plain_texts(self) -> Lookup:
        """All matches for strings that equal a wildcard-free name, computed once and reused across joins."""
        texts = self._filed.rows.where("startswith(_anchor, '=')").selectExpr(
            "substr(_anchor, 2) AS _spelt"
        )
        match_lookup = self.lookup_for(texts, "_spelt")
        return Lookup(
            match_lookup.rows.selectExpr(
                "_spelt", "struct(* EXCEPT (_spelt)) AS _plain"
            ),
            match_lookup.size_bytes,
        )

    @cached_property
    def _wildcards(self) -> Lookup:
        """Wildcard patterns, keyed by the prefix (``_start``) and suffix (``_end``) buckets they can match."""
        bucketed_df = (
            self._filed.rows.where("NOT startswith(_anchor, '=')")
            .selectExpr("*", f"explode({_candidate_buckets('^')}) AS _start")
            .selectExpr("*", f"explode({_candidate_buckets('$')}) AS _end")
        )
        return Lookup(bucketed_df, self._copied_bytes)

    @property
    def _joins_in_one_pass(self) -> bool:
        is_small = self._copies <= _MAX_COPIES and self._filed.is_broadcast
        return (
            is_small and self._wildcards.is_broadcast and self._plain_texts.is_broadcast
        )

    def matches(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Join each row to every name that ``text_col`` matches. Input strings should be distinct."""
        inner_anchors = f"CAST(array({', '.join(map(literal, self._inner_anchors))}) AS array<string>)"
        anchors = f"""concat(
            array('=' || _lowered, '^' || left(_lowered, {_ANCHOR_LENGTH}), '$' || right(_lowered, {_ANCHOR_LENGTH})),
            filter({inner_anchors}, _inner -> contains(_lowered, substr(_inner, 2))))"""
        lowercase_df = texts.selectExpr("*", f"lower({quoted(text_col)}) AS _lowered")
        probes = lowercase_df.selectExpr("*", f"explode({anchors}) AS _anchor")
        matched_df = self._filed.join(
            probes,
            "_anchor",
            where="startswith(_anchor, '=') OR _lowered LIKE _pattern",
        )
        return matched_df.select(*map(quoted, texts.columns), "_entry.*")

    def lookup_for(self, df: DataFrame, text_col: str) -> Lookup:
        """Build a lookup of matches for the distinct ``text_col`` values, so wide rows need only one equi-join."""
        return Lookup.per_key(
            df, [text_col], lambda distinct_df: self.matches(distinct_df, text_col)
        )

    def joiner_for(self, df: DataFrame, text_col: str) -> "PatternIndex | Lookup":
        """Return an object whose ``join`` adds matches to ``df`` or any DataFrame derived from it.

        A small index with few wildcards returns itself, which avoids scanning ``df`` up front.
        """
        return self if self._joins_in_one_pass else self.lookup_for(df, text_col)

    def join(self, df: DataFrame, text_col: str, how: str = "left") -> DataFrame:
        """Join each row to every name that ``text_col`` matches; a 'left' join keeps each unmatched row once."""
        if how != "left" or not self._joins_in_one_pass:
            return self.lookup_for(df, text_col).join(df, text_col, how)
        lowercase_df = df.selectExpr("*", f"lower({quoted(text_col)}) AS _lowered")
        joined_df = self._wildcards.join(
            self._plain_texts.join(lowercase_df, {"_spelt": "_lowered"}, "left"),
            {
                "_start": _hash_bucket(f"left(_lowered, {_ANCHOR_LENGTH})"),
                "_end": _hash_bucket(f"right(_lowered, {_ANCHOR_LENGTH})"),
            },
            "left",
            where="_plain IS NULL AND contains(_lowered, substr(_anchor, 2)) AND _lowered LIKE _pattern",
        )
        return joined_df.selectExpr("*", "coalesce(_plain, _entry) AS _name").select(
            *map(quoted, df.columns), "_name.*"
        )
