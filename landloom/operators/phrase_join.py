"""Find names mentioned in free text using an equi-join on word n-grams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.sqltext import with_computed_columns
from landloom.functions.text import normalize_nfc, words
from landloom.operators.lookup import Lookup
from landloom.operators.picking import first_per_key


def _with_words(df: DataFrame, text_col: str) -> DataFrame:
    return with_computed_columns(
        df.where(f"{text_col} IS NOT NULL").withColumn(
            "_words", normalize_nfc(text_col)
        ),
        _words=words("_words"),
    )


def find_mentions(
    texts: DataFrame,
    key_col: str,
    text_col: str,
    names: DataFrame,
    name_col: str,
    order_col: str,
) -> DataFrame:
    """Return one row per word n-gram that matches a name and is not contained in a longer mention.

    Names with the same words are deduplicated, keeping the first row by ``order_col``. The result has
    the text's unique ``key_col``, a 1-based ``word_position``, ``word_count`` and the columns of
    ``names``. Each word is first joined to the lengths of the names starting with it, so that only
    n-grams of those lengths are built.
    """
    name_phrases = (
        _with_words(names, name_col)
        .where("size(_words) > 0")
        .selectExpr(
            *names.columns,
            "array_join(_words, ' ') AS _phrase",
            "size(_words) AS word_count",
        )
    )
    phrase_lookup = Lookup.of(first_per_key(name_phrases, ["_phrase"], [order_col]))
    first_word_lookup = Lookup.of(
        phrase_lookup.rows.selectExpr(
            "substring_index(_phrase, ' ', 1) AS _word", "word_count AS _wanted"
        ).distinct()
    )
    max_words = first_word_lookup.rows.agg(F.max("_wanted")).first()[0] or 1

    word_positions = (
        _with_words(texts.select(key_col, text_col), text_col)
        .selectExpr(key_col, "_words", "posexplode(_words) AS (_at, _word)")
        .selectExpr(
            key_col,
            "_at + 1 AS word_position",
            "_word",
            f"slice(_words, _at + 1, {max_words}) AS _onward",
        )
    )
    candidates = first_word_lookup.join(
        word_positions, "_word", where="_wanted <= size(_onward)"
    )
    mentions = phrase_lookup.join(
        candidates, {"_phrase": "array_join(slice(_onward, 1, _wanted), ' ')"}
    )
    max_previous_end = f"""max(word_position + word_count) OVER (PARTITION BY {key_col}
        ORDER BY word_position, word_count DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        mentions.selectExpr(
            key_col,
            "word_position",
            "word_count",
            *names.columns,
            f"{max_previous_end} AS _covered_to",
        )
        .where("word_position + word_count > coalesce(_covered_to, 0)")
        .drop("_covered_to")
    )
