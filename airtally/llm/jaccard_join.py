"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Shingles are globally ordered by ascending frequency. Two sets can meet the threshold only if their *prefixes*, the
first ``size - ceil(threshold * size) + 1`` shingles, overlap. Sets with the same size and prefix pass or
fail every filter together, so they are collapsed into one *group*. Group pairs are pruned by size and
positional filters, and only the remaining candidates are expanded into member pairs and verified.

A shingle that occurs in only one set is *private*. Private shingles sort first and can never match, so
only their count is stored, and near-duplicates that differ only in private shingles fall into the same group.

Shingles and whole sets are compared by 64-bit hashes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from airtally.functions.totals import named_columns
from airtally.llm.packed import Records, bucket_count, coalesce_batches, pack, unpack
from airtally.llm.rows import (
    filter_by_ids,
    salted_join,
    map_texts,
    materialize_and_release_shuffles,
    with_group_totals,
)
from airtally.llm.text import (
    NON_SPACE,
    RaggedArray,
    changes,
    iter_text_slices,
    shingles,
    to_signed,
    to_struct_array,
    words,
)
from airtally.operators.components import connected_components
from airtally.operators.skew import LookupTable

# Switch to exhaustive comparison once at most this many candidate pairs remain per prefix entry.
PAIRS_PER_ENTRY = 16

# Number of 64-bit words in a set's bitmap signature; each shared shingle flips one bit. Must be a power of two.
_PARITY_WORDS = 4

# Sentinel owner for a shingle that occurs in multiple sets. This is the id of the empty set, which owns no shingles.
_MULTIPLE_OWNERS = 0


def _build_shingle_sets(
    texts: Sequence[bytes], width: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct shingles and a set id, which is the same for identical sets."""
    sets = shingles(words(texts, NON_SPACE), width).distinct()
    return sets, to_signed(sets.sums())


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[RaggedArray, np.ndarray]]:
    return (
        _build_shingle_sets(texts, width)
        for batch in batches
        for texts in iter_text_slices(batch["text"])
    )


def _resolve_shingle_owners(records: Records) -> Records:
    """Deduplicate shingles, assigning each its sole owner or ``_MULTIPLE_OWNERS``.

    Input order is preserved because it compresses well.
    """
    order = np.argsort(records["shingle"])
    starts = np.flatnonzero(changes(records["shingle"][order]))
    owners = records["owner"][order]
    resolved_owners = records["owner"].copy()
    resolved_owners[
        order[
            starts[
                np.minimum.reduceat(owners, starts)
                != np.maximum.reduceat(owners, starts)
            ]
        ]
    ] = _MULTIPLE_OWNERS
    unique_indices = np.sort(order[starts])
    return {
        "shingle": records["shingle"][unique_indices],
        "owner": resolved_owners[unique_indices],
    }


def _private_shingle_lower_bounds(
    docs: DataFrame, width: int, sample_rate: float, total_shingles: int
) -> DataFrame:
    """Compute a lower bound on each set's ``private`` count from the lowest ``sample_rate`` fraction of the hash range.

    All documents are included, and shingles are deduplicated per batch before the shuffle. Only 32 bits of each hash
    are shuffled alongside the bucket: a collision makes a shingle appear shared, so the bound still holds.
    """
    max_hash = np.uint64(min(int(sample_rate * 2**64), 2**64 - 1))
    num_buckets = bucket_count(sample_rate * total_shingles / 2)

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for sets, set_ids in _iter_shingle_sets(batches, width):
            sampled = sets.where(sets.values <= max_hash)
            yield {
                "shingle": sampled.values,
                "owner": np.repeat(set_ids, sampled.sizes()),
            }

    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in map(
            _resolve_shingle_owners, coalesce_batches(sample_shingles(batches))
        ):
            truncated_hashes = (records["shingle"] >> np.uint64(26)).astype(np.uint32)
            yield pack(
                records | {"shingle": truncated_hashes}, records["shingle"], num_buckets
            )

    def count_private(table: pa.Table) -> pa.Table:
        owners = _resolve_shingle_owners(unpack(table))["owner"]
        set_ids, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table(
            pack(
                {"set_id": set_ids, "private": counts.astype(np.int32)},
                set_ids,
                num_buckets,
            )
        )

    def sum_counts(table: pa.Table) -> pa.Table:
        records = unpack(table)
        set_ids, set_indices = np.unique(records["set_id"], return_inverse=True)
        return pa.table(
            {
                "set_id": set_ids,
                "private": np.bincount(set_indices, records["private"]).astype(
                    np.int64
                ),
            }
        )

    packed = docs.select("text").mapInArrow(
        pack_shingles, "bucket long, shingle array<int>, owner array<long>"
    )
    partial_counts = packed.groupBy("bucket").applyInArrow(
        count_private, "bucket long, set_id array<long>, private array<int>"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "set_id long, private long"
    )


def _prefix_length(size: str, threshold: Fraction) -> str:
    return f"({size} * {threshold.denominator - threshold.numerator} DIV {threshold.denominator} + 1)"


def _meets_threshold_sql(
    overlap: str, size: str, other_size: str, threshold: Fraction
) -> str:
    """Build an integer-only SQL predicate for whether two sets with the given overlap meet the threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return f"{overlap} * {denominator + numerator} >= ({size} + {other_size}) * {numerator}"


def _find_candidate_sets(
    docs: DataFrame, membership: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``set_id`` and ``shingles`` for the distinct sets whose prefix may contain a shared shingle.

    A typical document has far more private shingles than its prefix length. A sample of twice the prefix length
    is enough to prove that, so only the few remaining sets need all their shingles counted and sorted.
    """
    distinct_sets = (
        membership.where("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(*named_columns(doc_id="min(doc_id)"))
    )
    total_shingles = membership.selectExpr("sum(n_shingles)").first()[0] or 0
    sample_rate = min(max(2 * float(1 - threshold), 0.1), 1)
    candidates = distinct_sets.join(
        _private_shingle_lower_bounds(docs, width, sample_rate, total_shingles),
        "set_id",
        "left",
    )
    candidates = candidates.where(
        f"coalesce(private, 0) < {_prefix_length('n_shingles', threshold)}"
    )

    def extract_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets, set_ids in _iter_shingle_sets(batches, width):
            unique_indices = np.unique(set_ids, return_index=True)[1]
            yield pa.record_batch(
                {"set_id": set_ids, "shingles": sets.to_arrow()}
            ).take(unique_indices)

    texts = filter_by_ids(docs, candidates, "semi").select("text")
    return materialize_and_release_shuffles(
        texts.mapInArrow(extract_sets, "set_id long, shingles array<long>")
    )


def _with_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each set's ``shared`` shingles (rarest first), the subset in its ``prefix``, and its ``group_id``."""
    entries = sets.selectExpr("set_id", "BIGINT(size(shingles)) AS size", "shingles")
    entries = entries.selectExpr("set_id", "size", "explode(shingles) AS shingle")
    frequencies = (
        entries.groupBy("shingle")
        .agg(*named_columns(frequency="count(*)"))
        .where("frequency > 1")
    )
    return (
        salted_join(entries, frequencies, "shingle", "set_id")
        .groupBy("set_id", "size")
        .agg(
            *named_columns(
                shared="array_distinct(sort_array(collect_list(struct(frequency, shingle))).shingle)"
            )
        )
        .selectExpr("*", "size - size(shared) AS private")
        .where(f"private < {_prefix_length('size', threshold)}")
        .selectExpr(
            "*",
            f"slice(shared, 1, INT({_prefix_length('size', threshold)} - private)) AS prefix",
        )
        .selectExpr(
            "*",
            "xxhash64(size, private, prefix) AS group_id",
            f"{_signature_sql()} AS outline",
        )
    )


def _signature_sql() -> str:
    """Build the SQL for a bitmap signature that bounds the difference of two sets without comparing their shingles."""
    mask_template = f"IF(shiftright(shingle, 6) & {_PARITY_WORDS - 1} = {{}}, shiftleft(1L, INT(shingle & 63)), 0L)"
    parities = (
        f"aggregate(shared, 0L, (bits, shingle) -> bits ^ {mask_template.format(word)}) AS parity{word}"
        for word in range(_PARITY_WORDS)
    )
    return f"struct(size, private, {', '.join(parities)})"


def _signature_filter_sql(left: str, right: str, threshold: Fraction) -> str:
    """Build a SQL predicate for whether two sets can meet the threshold, based on their signatures.

    Each private shingle and each differing bit implies a shingle that occurs in only one of the two sets.
    """
    hamming_distance = " + ".join(
        f"bit_count({left}.parity{word} ^ {right}.parity{word})"
        for word in range(_PARITY_WORDS)
    )
    max_overlap = f"(({left}.size - {left}.private + {right}.size - {right}.private - ({hamming_distance})) DIV 2)"
    return _meets_threshold_sql(max_overlap, f"{left}.size", f"{right}.size", threshold)


def _build_prefix_index(members: DataFrame) -> DataFrame:
    """Return one row per group and prefix ``shingle``. ``rest`` counts the set's shingles from that position onward."""
    groups = members.groupBy("group_id", "size", "private", "prefix", "linked")
    return (
        materialize_and_release_shuffles(
            groups.agg(
                *named_columns(
                    leader="min(set_id)", component="min(component)", members="count(*)"
                )
            )
        )
        .selectExpr("* EXCEPT (prefix)", "posexplode(prefix) AS (place, shingle)")
        .selectExpr("* EXCEPT (place)", "size - private - place AS rest")
    )


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus preprocessed for the join. ``membership`` holds each row's ``doc_id``, ``set_id`` and ``n_shingles``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and represented as sets of distinct shingles. A text
    shorter than the shingle width yields one shingle. A text that is null or has no words yields the empty set and
    never matches. Documents with identical sets match and share a ``set_id``, so they are never expanded into pairs.
    """

    membership: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, docs: DataFrame, width: int = 5, threshold: float = 0.8) -> JaccardJoin:
        """Prepare a join from ``doc_id`` and ``text``, matching ``width``-word shingle sets at or above ``threshold``."""
        ratio = Fraction(threshold).limit_denominator(10**6)
        if width < 1 or not 0 < ratio <= 1:
            raise ValueError("width must be positive, and threshold in (0, 1]")

        def summarize(texts: list[bytes]) -> pa.StructArray:
            sets, set_ids = _build_shingle_sets(texts, width)
            return to_struct_array(set_id=set_ids, n_shingles=sets.sizes())

        docs = docs.select("doc_id", "text")
        summary = map_texts(docs, summarize, "set_id long, n_shingles long")
        membership = materialize_and_release_shuffles(
            docs.select("doc_id", summary.alias("summary")).select(
                "doc_id", "summary.*"
            )
        )
        return cls(
            membership,
            materialize_and_release_shuffles(
                _with_prefixes(
                    _find_candidate_sets(docs, membership, width, ratio), ratio
                )
            ),
            ratio,
        )

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``set_a``, ``set_b`` and their ``jaccard`` similarity.

        The pair count is quadratic in the size of a near-duplicate cluster. ``components`` avoids enumerating them.
        """
        members = self._unmerged()
        pairs = self._member_pairs(
            self._group_pairs(_build_prefix_index(members)), members
        )
        return self._verified(pairs).selectExpr(
            "a.set_id AS set_a", "b.set_id AS set_b", "jaccard"
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

        Edges within a known component are redundant, so clusters are first merged around anchors at linear cost.
        This repeats while many candidate pairs remain and each iteration halves them. Then *all* group pairs in
        different components are filtered, expanded and verified, which makes the result exact.

        Duplicate rows are preserved. A row with a null id still connects other rows, but null becomes the component
        id only if the component has no other id.
        """
        members = self._unmerged()
        previous_pairs = math.inf
        entries = _build_prefix_index(members)
        for iteration in itertools.count():
            members = self._merged(
                members, self._anchor_pairs(entries, members, iteration)
            )
            entries = _build_prefix_index(members)
            remaining_pairs, entry_count = self._workload(entries)
            if (
                remaining_pairs <= PAIRS_PER_ENTRY * entry_count
                or 2 * remaining_pairs > previous_pairs
            ):
                break
            previous_pairs = remaining_pairs
        if remaining_pairs:
            members = self._merged(
                members, self._member_pairs(self._group_pairs(entries), members)
            )

        labels = LookupTable(
            members.select("set_id", "component"), "set_id", members.count()
        )
        labelled = labels.attach(self.membership, "doc_id").withColumn(
            "component", coalesce("component", "set_id")
        )
        return with_group_totals(
            labelled, "component", "doc_id", lowest=("min", "doc_id")
        ).selectExpr(
            "doc_id", "n_shingles", "IF(n_shingles = 0, doc_id, lowest) AS component_id"
        )

    def _unmerged(self) -> DataFrame:
        return self.sets.selectExpr(
            "* EXCEPT (shared)", "set_id AS component", "false AS linked"
        )

    def _indexed(self) -> str:
        """Build a SQL predicate for whether an entry is in its set's indexing prefix.

        These entries occur early enough to be the first shingle shared with a matching set of equal or greater size.
        """
        return _meets_threshold_sql("rest", "size", "size", self.threshold)

    def _workload(self, entries: DataFrame) -> tuple[float, int]:
        """Return the number of prefix matches between sets in different components, and the total prefix length."""
        indexed_count_sql = (
            f"CAST(sum(IF({self._indexed()}, members, 0)) AS DECIMAL(18))"
        )
        resolved_pairs_sql = "sum(IF(linked, probing, 1) * indexed)"
        pair_count, entry_count = (
            entries.groupBy("shingle", "component", "linked")
            .agg(*named_columns(probing="sum(members)", indexed=indexed_count_sql))
            .groupBy("shingle")
            .agg(
                *named_columns(
                    probing="sum(probing)",
                    pairs=f"sum(probing) * sum(indexed) - {resolved_pairs_sql}",
                )
            )
            .selectExpr("sum(DOUBLE(pairs))", "sum(probing)")
            .first()
        )
        return pair_count or 0, entry_count or 0

    def _anchor_pairs(
        self, entries: DataFrame, members: DataFrame, iteration: int
    ) -> DataFrame:
        """Pair each set with its group's leader and with two anchors for each shingle in its prefix.

        One anchor has the lowest fraction of private shingles, as is typical of the original among near-duplicates.
        The other is resampled on each iteration, so it most likely belongs to the largest cluster.
        """
        anchor_sql = "struct(leader, component, size, rest)"
        centrality_key = "struct(private / size, leader)"
        random_key = f"xxhash64({iteration}, leader)"
        anchors = entries.groupBy("shingle").agg(
            *named_columns(
                anchors=f"array(min_by({anchor_sql}, {centrality_key}), min_by({anchor_sql}, {random_key}))"
            )
        )
        group_anchors = (
            salted_join(entries, anchors, "shingle", "group_id")
            .selectExpr(
                "group_id",
                "size",
                "rest",
                f"explode(anchors || array({anchor_sql})) AS anchor",
            )
            .where(
                _meets_threshold_sql(
                    "least(rest, anchor.rest)", "size", "anchor.size", self.threshold
                )
            )
            .selectExpr(
                "group_id",
                "anchor.leader AS other_set",
                "anchor.component AS other_component",
            )
            .distinct()
        )
        pairs = salted_join(
            members.select("group_id", "set_id", "component"),
            group_anchors,
            "group_id",
            "set_id",
        )
        return pairs.drop("group_id")

    def _group_pairs(self, entries: DataFrame) -> DataFrame:
        """Return group pairs that pass the prefix and positional filters and are not already in the same component.

        Each entry is joined first to the other *components* that contain its shingle, and only then to their entries.
        This avoids generating pairs within an already merged cluster.
        """
        index = entries.where(self._indexed()).selectExpr(
            "shingle",
            "group_id AS other_group",
            *(
                f"{column} AS other_{column}"
                for column in ("component", "size", "rest")
            ),
            "xxhash64(shingle, component) AS posting",
        )
        postings = index.groupBy("shingle", "other_component", "posting").agg(
            *named_columns(other_size="min(other_size)", other_rest="max(other_rest)")
        )
        pair_filter = f"other_size <= size AND {_meets_threshold_sql('least(rest, other_rest)', 'size', 'other_size', self.threshold)}"
        probes = salted_join(entries, postings, "shingle", "group_id").where(
            f"component <> other_component AND {pair_filter}"
        )
        candidates = salted_join(
            index,
            probes.select("posting", "group_id", "size", "rest"),
            "posting",
            "other_group",
        )
        self_pairs = entries.where(
            f"NOT linked AND members > 1 AND {self._indexed()}"
        ).select("group_id", "group_id")
        return (
            candidates.where(pair_filter)
            .select("group_id", "other_group")
            .union(self_pairs)
            .distinct()
        )

    def _member_pairs(self, group_pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Expand group pairs into member pairs. The signature filter prunes most false positives inside the join."""
        left = members.select("group_id", "set_id", "component", "outline")
        right = left.toDF(
            "other_group", "other_set", "other_component", "other_outline"
        )
        left_expanded = salted_join(left, group_pairs, "group_id", "set_id")
        pairs = salted_join(right, left_expanded, "other_group", "other_set")
        return pairs.where(
            _signature_filter_sql("outline", "other_outline", self.threshold)
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold: ``a`` and ``b``, each a set id and component, and ``jaccard``."""
        endpoints = "struct(set_id, component), struct(other_set AS set_id, other_component AS component)"
        canonical_pairs = pairs.where("component <> other_component").selectExpr(
            f"least({endpoints}) AS a", f"greatest({endpoints}) AS b"
        )
        exploded = materialize_and_release_shuffles(
            canonical_pairs.distinct()
        ).selectExpr("a", "b", "explode(array(a.set_id, b.set_id)) AS set_id")
        return (
            salted_join(
                exploded, self.sets.select("set_id", "size", "shared"), "set_id", "a, b"
            )
            .groupBy("a", "b")
            .agg(*named_columns(sizes="sum(size)", both="collect_list(shared)"))
            .selectExpr(
                "a",
                "b",
                "sizes",
                "BIGINT(size(array_intersect(both[0], both[1]))) AS overlap",
            )
            .where(_meets_threshold_sql("overlap", "sizes", "0", self.threshold))
            .selectExpr("a", "b", "overlap / (sizes - overlap) AS jaccard")
        )

    def _merged(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        """Merge the components of verified pairs. Groups are split by component, but unmatched sets stay together."""
        component_lookup = connected_components(
            self._verified(pairs).selectExpr("a.component AS a", "b.component AS b")
        )
        return materialize_and_release_shuffles(
            component_lookup.attach(
                members.withColumnRenamed("component", "node"), "set_id"
            )
            .withColumn("linked", expr("linked OR component IS NOT NULL"))
            .withColumn("component", coalesce("component", "node"))
            .withColumn(
                "group_id",
                expr("xxhash64(size, private, prefix, IF(linked, component, NULL))"),
            )
            .drop("node")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows with the lowest ``doc_id`` in each connected component, unchanged; see ``JaccardJoin``.

    Texts with no words are never treated as duplicates. Rows are dropped by id, so rows that share an id (including
    null) are all dropped if any of them has a lower id in its component, and are otherwise all kept.
    """
    components = JaccardJoin.of(docs, width, threshold).components()
    return filter_by_ids(docs, components.where("NOT doc_id <=> component_id"), "anti")
