"""Mix sources to target weights by Poisson resampling, using only Spark built-in functions.

A source's *rate* is the expected number of copies of each of its documents needed for the source to reach its
target share. Each document's copy count is sampled from a Poisson distribution with that mean, using inverse
transform sampling on a hash of the document ID. Tasks therefore need no coordination, and task retries are
deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    lit,
    map_from_arrays,
    sort_array,
    try_element_at,
    when,
)

from airtally.llm.rows import materialize_and_release_shuffles
from airtally.operators.skew import LookupTable
from airtally.session import get_shuffle_partitions

# Documents with more copies than this are split into blocks and repartitioned before exploding, to avoid skew.
COPIES_PER_BLOCK = 256


def _source_weight_column(weights: Mapping[str | None, float]) -> Column:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    names = lit(list(named_weights)).cast("array<string>")
    values = lit(list(named_weights.values())).cast("array<double>")
    source_weight = coalesce(
        try_element_at(map_from_arrays(names, values), "source"), lit(0.0)
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, target ``share`` of the mixture and sampling ``rate`` for each ``source``.

    A document's size is its UTF-8 byte length plus one for the end-of-document marker; null text counts as empty.
    The target mixture size is ``epochs`` times the corpus size. Shares are ``weights`` normalised over the sources
    present, and a missing weight counts as zero. Without ``weights``, shares are proportional to
    ``size ** (1 / temperature)``, which upsamples small sources. Null is treated as a separate source, whose key
    in ``weights`` is None.
    """
    if temperature <= 0 or epochs < 0:
        raise ValueError("temperature must be positive, and epochs not negative")
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _source_weight_column(weights)
    )
    sizes = docs.groupBy("source").agg(
        expr("sum(coalesce(octet_length(text), 0) + 1L) AS size")
    )
    sizes = materialize_and_release_shuffles(sizes.withColumn("weight", weight))
    total_size, total_weight = sizes.selectExpr("sum(size)", "sum(weight)").first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return sizes.select("source", "size", share.alias("share"), rate.alias("rate"))


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as a ``cumulative`` array, starting at the count ``fewest``.

    The table covers nine standard deviations on either side of the mean, beyond which no 53-bit sample can fall.
    Probabilities are computed from successive ratios in log space, since ``exp(-rate)`` underflows for large rates.
    """
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("copies")
    return (
        rates.where("rate > 0")
        .selectExpr(
            "source", "rate", "greatest(floor(rate - 9 * sqrt(rate)), 0) AS fewest"
        )
        .selectExpr(
            "*", "explode(sequence(fewest, ceil(rate + 9 * sqrt(rate)) + 12)) AS copies"
        )
        .withColumn(
            "odds",
            exp(
                expr("sum(IF(copies = fewest, 0, ln(rate / copies)))").over(
                    cumulative_window
                )
            ),
        )
        .withColumn("running", F.sum("odds").over(cumulative_window))
        .withColumn(
            "probability", col("running") / F.max("running").over(source_window)
        )
        .groupBy("source", "fewest")
        .agg(sort_array(collect_list("probability")).alias("cumulative"))
        .selectExpr("array(source) AS source_key", "fewest", "cumulative")
    )


def _sort_by_shuffle_key(df: DataFrame) -> DataFrame:
    """Sort globally by ``shuffle_key``. Hashes are uniform, so equal-width ranges give balanced partitions.

    ``orderBy`` would scan all text again to sample range boundaries, and those would differ between runs.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_id = expr(
        f"INT(shiftright((shiftright(shuffle_key, 32) + {2**31}L) * {num_partitions}, 32))"
    )
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row by a Poisson-distributed count with its source's ``rate`` as the mean, then shuffle.

    The result has the input columns plus a zero-based ``copy_no`` and the ``shuffle_key`` it is sorted by;
    existing columns with these names are replaced. Counts and order depend only on ``seed`` and ``doc_id``
    (numeric or string), falling back to the text if the ID is null, so duplicate rows each get the same count.
    Sources missing from ``rates`` are dropped. Empty input returns an empty result.
    """
    cdf_tables = materialize_and_release_shuffles(_build_poisson_cdf_tables(rates))
    num_entries, max_copies = cdf_tables.selectExpr(
        "sum(size(cumulative))", "max(fewest + size(cumulative))"
    ).first()
    keyed_docs = docs.drop("copy_no", "shuffle_key").selectExpr(
        "struct(*) AS row",
        "array(source) AS source_key",
        f"IF(doc_id IS NULL, xxhash64({seed}L, xxhash64(text)), xxhash64({seed}L, doc_id)) AS draw",
    )
    uniform_expr = f"shiftrightunsigned(draw, 11) / {2**53}D"
    blocks = (
        LookupTable(cdf_tables, "source_key", num_entries or 0)
        .attach(keyed_docs, "draw", "inner")
        .selectExpr(
            "row",
            "draw",
            f"fewest + size(filter(cumulative, below -> below <= {uniform_expr})) AS copies",
        )
        .selectExpr(
            "*",
            f"explode(IF(copies > 0, sequence(0L, copies - 1, {COPIES_PER_BLOCK}L), NULL)) AS first",
        )
    )
    if (max_copies or 0) > COPIES_PER_BLOCK:
        blocks = blocks.repartition(
            get_shuffle_partitions(docs.sparkSession), "draw", "first"
        )
    copy_numbers_expr = (
        f"sequence(first, least(first + {COPIES_PER_BLOCK}, copies) - 1)"
    )
    copies = blocks.selectExpr(
        "row", "draw", f"explode({copy_numbers_expr}) AS copy_no"
    )
    return _sort_by_shuffle_key(
        copies.selectExpr("row.*", "copy_no", "xxhash64(draw, copy_no) AS shuffle_key")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return a shuffled mixture in which each source has its target share of bytes in expectation.

    See ``compute_source_rates`` for the target shares and ``replicate`` for the output schema. As with any sampling
    with replacement, an expected fraction ``exp(-rate)`` of a source's documents is never selected.
    """
    return replicate(
        docs, compute_source_rates(docs, weights, temperature, epochs), seed
    )
