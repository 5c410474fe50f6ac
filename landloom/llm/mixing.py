"""Mix the sources of a corpus to target weights by upsampling and downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from landloom.llm.batches import unique_column_name
from landloom.llm.staging import stage_to_parquet
from landloom.llm.words import word_count
from landloom.operators.lookup import Lookup
from landloom.operators.ordered import OrderedGroups
from landloom.workspace import materialize, materialize_with

Weights = Mapping[str | None, float] | Sequence[float]


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    with_null_flag = materialize(sources.withColumn("unnamed", isnull("source")))
    ranked = (
        OrderedGroups.of(with_null_flag, [], ["unnamed", "source"])
        .with_row_number("place")
        .result()
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.select(
        *sources.columns,
        weight_array[(col("place") - 1) % len(weights)].alias("weight"),
    )


def compute_source_targets(
    sources: DataFrame, weights: Weights, total_share: float, max_repeats: float
) -> DataFrame:
    """Add ``weight`` and ``target`` to a DataFrame of ``source`` and ``source_size``.

    Uses water-filling: a target is the source's weight times a common scale, or its cap if that is lower. Each
    iteration raises the scale to redistribute the capped sources' excess, until no more sources reach their cap.
    """
    weighted, totals = materialize_with(
        _with_weight(sources, weights), size="sum(source_size)", weight="sum(weight)"
    )
    cap = col("source_size") * float(max_repeats)
    budget = total_share * (totals["size"] or 0)
    scale = 0.0
    capped_size = 0.0
    uncapped_weight = totals["weight"]
    while (
        uncapped_weight
        and (new_scale := (budget - capped_size) / uncapped_weight) > scale
    ):
        scale = new_scale
        is_capped = col("weight") * scale > cap
        capped_size, uncapped_weight = weighted.agg(
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
    return weighted.withColumn("target", least(col("weight") * scale, cap))


def _copies(rate: str, row_hash: str, draw: int | str) -> str:
    """Build SQL that stochastically rounds ``rate``, rounding up with probability equal to its fractional part."""
    uniform = f"shiftrightunsigned(xxhash64({row_hash}, int({draw})), 11) / {1 << 53}D"
    return f"int(floor({rate}) + int({uniform} < {rate} - floor({rate})))"


def _select_best_draw(
    targets: DataFrame, sizes: DataFrame, draws: int, tolerance: float
) -> DataFrame:
    """Add each source's sampling ``rate`` and ``draw``: the first within tolerance of the target, else the closest."""
    rates = targets.selectExpr(
        "*", "coalesce(try_divide(target, source_size), 0D) AS rate"
    )
    totals_sql = ", ".join(
        f"sum(size * {_copies('rate', 'row_hash', draw)})"
        for draw in range(1, draws + 1)
    )
    errors_sql = f"transform(array({totals_sql}), taken -> greatest(abs(taken - target), {tolerance}D * target)) AS misses"
    draw_errors = (
        Lookup.of(rates)
        .join(sizes, "source", null_safe=True)
        .groupBy(rates.columns)
        .agg(expr(errors_sql))
    )
    return draw_errors.selectExpr(
        *rates.columns, "array_position(misses, array_min(misses)) AS draw"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
    source: str = "source",
    text: str = "text",
    id_column: str = "doc_id",
    size: Column | None = None,
    into: str = "mix",
    draws: int = 32,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add or replace the struct ``into`` with each row's ``size``, ``source_size``, ``target`` and ``copies``.

    A source's sampling rate is its target divided by its size. Each document's copy count is that rate,
    rounded up with probability equal to its fractional part and down otherwise. The draw is a hash of the
    seed, id and text, so it is the same across reruns, task retries and duplicate rows. Null is treated as
    a regular source. A null text has size 0, and a source of size 0 produces no copies.

    A few long documents can push a small source far from its target, so a source outside the tolerance is
    resampled with another seed (Fuller, "Some design properties of a rejective sampling procedure", 2009).
    All seeds are evaluated in one pass over the sizes and hashes, without reading the texts.

    Args:
        weights: A mapping from source to weight, where missing sources get 0; or a sequence of weights
            assigned cyclically to the sources, sorted by name with null last.
        total_share: The size of the mix as a multiple of the corpus size.
        max_repeats: Caps each target at this multiple of its source's size; the excess is redistributed by weight.
        size: The token count of a document; defaults to its word count.
        draws: The number of seeds to try per source. With 1, documents are sampled fully independently.
        tolerance: The relative deviation from a source's target that is accepted without trying the next seed.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, total_share, max_repeats) < 0:
        raise ValueError(
            "A mix needs weights, and neither they nor its limits may be negative"
        )
    if draws < 1:
        raise ValueError("A mix needs at least one draw")
    size = word_count(text) if size is None else coalesce(size.cast("long"), lit(0))
    row_hash = xxhash64(lit(seed), id_column, text)
    sizes = stage_to_parquet(
        docs.select(source, size, row_hash).toDF("source", "size", "row_hash"),
        "document-sizes",
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    best_draws = _select_best_draw(
        compute_source_targets(sources, weights, total_share, max_repeats),
        sizes,
        draws,
        tolerance,
    )

    source_plan_col = unique_column_name(docs, "source_plan")
    hash_col = unique_column_name(docs, "row_hash")
    source_lookup = Lookup.of(
        best_draws.selectExpr("source", "struct(source_size, target, rate, draw)").toDF(
            source, source_plan_col
        )
    )
    copies = expr(
        _copies(f"{source_plan_col}.rate", hash_col, f"{source_plan_col}.draw")
    )
    plan = struct(
        size.alias("size"),
        f"{source_plan_col}.source_size",
        f"{source_plan_col}.target",
        copies.alias("copies"),
    )
    with_plan = (
        source_lookup.join(docs, source, null_safe=True)
        .withColumn(hash_col, row_hash)
        .withColumn(into, plan)
    )
    return with_plan.drop(source_plan_col, hash_col)


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``plan_mix`` specifies for these options."""
    plan_col = unique_column_name(docs, "mix")
    copy_col = unique_column_name(docs, "copy")
    with_plan = plan_mix(docs, weights, into=plan_col, **options)
    return with_plan.withColumn(
        copy_col, explode(array_repeat(lit(0), col(plan_col)["copies"]))
    ).drop(plan_col, copy_col)
