"""Exact document self-join on the Jaccard similarity of word n-grams, using a token-group matrix.

1. Identical sets are deduplicated. Sets that share their two smallest tokens form groups of bounded size, and
   each group's token union is stored as one row of the matrix (:mod:`halfstar.llm.token_groups`).
2. A set *probes* a group: its overlap with the union is an upper bound, and the members are only compared if that
   bound meets the threshold. Every link between distinct sets is found this way.
3. To avoid probing every group, an inverted index maps the keys of each set's rarest parts to the set and its
   group. Two similar sets always share a posting list, and a set with no postings is not assigned to a group.
4. When posting lists span many groups, as with templated text, their sets are reindexed on larger parts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import splitmix64
from halfstar.llm.batches import (
    Columns,
    binary_array,
    list_array,
    map_batches,
    map_groups,
    map_text_batches,
    split_batches,
)
from halfstar.llm.components import connected_components
from halfstar.llm.shingles import ShingleSets, shingle_sets
from halfstar.llm.sieve import bloom_filtered_lookup
from halfstar.llm.token_groups import (
    TokenGroup,
    covering_keys,
    part_keys,
    meets_threshold,
)
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.visits import colocate_in_cells
from halfstar.sources.scratch import discard, compute_metrics, stage

# Approximate number of slots per group. Each set takes one slot, plus one for every TOKENS_PER_SLOT tokens.
GROUP_CAPACITY = 256
TOKENS_PER_SLOT = 2048
# If a posting list spans more groups than this, sets are bounded against their combined union before probing.
SMALL_GROUP_COUNT = 4
# Per-key and fixed costs of reindexing, measured in probe tokens.
TOKENS_PER_KEY, TOKENS_PER_LISTING = 16, 1 << 22
HASH_BATCH_BYTES = 256 * 1024

MEMBER_COLUMNS = ("set_id", "group", "size", "component")
OUTSIDE_MAIN_COMPONENT_SQL = "component != main"

SKETCHES_SCHEMA = """doc_id BIGINT, variant BIGINT, size BIGINT, fingerprint BINARY, family BIGINT,
    cuts ARRAY<STRUCT<needed: INT, parts: ARRAY<BIGINT>>>"""
COVERING_SCHEMA = (
    "set_id BIGINT, group BIGINT, size BIGINT, component BIGINT, parts ARRAY<BIGINT>"
)
MATRIX_SCHEMA = "group BIGINT, members BINARY, union BINARY, bitmaps BINARY"
PROBE_RESULTS_SCHEMA = "set_id BIGINT, opened BOOLEAN, n_linked BIGINT, others ARRAY<BIGINT>, similarities ARRAY<DOUBLE>"

# Takes a group's size and returns a function that selects which of a probe's matching members to emit.
LinkSelectorFactory = Callable[[int], Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class JaccardJoin:
    """Staged tables for a join: all ``rows`` with their set ids, the grouped ``sets``, the ``matrix`` and its index."""

    threshold: Fraction
    rows: DataFrame
    sets: DataFrame
    matrix: DataFrame
    index: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        group_places: int = GROUP_CAPACITY,
    ) -> "JaccardJoin":
        """Build the self-join from ``doc_id`` and ``text``. Best suited to thresholds of about 0.7 and above.

        Text is split on ASCII whitespace and only A-Z is lowercased. Text shorter than a shingle forms a single
        shingle, null or empty text matches nothing, and long text is not truncated. The threshold is inclusive.
        Every row is a separate document, even if its id is null or duplicated, so duplicate rows are linked like
        any other copies. Empty input produces empty output, and other columns are ignored.
        """
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies above 0 and up to 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator()
        texts = documents.select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("variant"), "text"
        )
        sketches = map_text_batches(
            texts,
            partial(_compute_sketches, shingle_words, exact_threshold),
            SKETCHES_SCHEMA,
            HASH_BATCH_BYTES,
        )
        rows = _with_set_ids(
            stage(sketches.withColumn("row_no", F.monotonically_increasing_id())).frame
        )
        distinct_sets = rows.filter("row_no = set_id")
        members = _assign_groups(
            lookup(
                distinct_sets.drop("cuts"),
                _select_rarest_parts(distinct_sets),
                how="inner",
                even=True,
            ),
            group_places,
        )

        member_keys = LookupTable.stage(
            members.select("doc_id", "variant", "set_id"), "doc_id", "variant"
        )
        member_texts = bloom_filtered_lookup(texts, member_keys, "inner")
        tokens = map_text_batches(
            member_texts,
            partial(_tokenize, shingle_words),
            "set_id BIGINT, tokens BINARY",
            HASH_BATCH_BYTES,
        )
        assignments = members.select("set_id", "group", "copies").hint("shuffle_hash")
        sets, _ = stage(tokens.dropDuplicates(["set_id"]).join(assignments, "set_id"))
        matrix, _ = stage(
            map_groups(
                sets, "group", _build_group_matrix, MATRIX_SCHEMA, order=["set_id"]
            )
        )
        discard(member_keys.frame)
        index = members.select(
            F.explode("parts").alias("part"), "set_id", "group", "size", "centrality"
        )
        return cls(
            exact_threshold,
            rows.select("doc_id", "size", "set_id", "original_id", "copies"),
            sets,
            matrix,
            index,
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

        Each set first probes only the group of the most central set in its posting lists. This connects any number
        of near duplicates in linear work. Further probes are limited to lists that still span multiple components.
        """
        most_central = F.max(F.struct("centrality", "group")).alias("center")
        centers = (
            self.index.groupBy("part").agg(most_central).select("part", "center.*")
        )
        candidates = lookup(
            self.index.select("part", "set_id"), LookupTable.stage(centers, "part")
        )
        links = self._spanning_links(
            candidates.groupBy("set_id")
            .agg(most_central)
            .select("set_id", "center.group")
        )
        roots = connected_components(links)
        extra_links = self._spanning_links(
            _cross_component_probes(
                self._open_lists(_with_components(self.index, roots))
            )
        )
        if not extra_links.isEmpty():
            roots = connected_components(extra_links.union(roots.frame))

        component_rows = _with_components(self.rows, roots)
        labels = component_rows.groupBy("component").agg(
            F.min("original_id").alias("first"), F.max("set_id").alias("last")
        )
        labeled_rows = lookup(
            component_rows,
            LookupTable.stage(
                labels.filter("last > component").drop("last"), "component"
            ),
        )
        return labeled_rows.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first, original_id) AS component_id",
        )

    def originals(self) -> DataFrame:
        """Map each ``doc_id`` to its canonical ``original_id``, the smallest id with an identical shingle set."""
        return self.rows.select("doc_id", "original_id")

    def pairs(self) -> DataFrame:
        """Return linked pairs of distinct sets: canonical ids ``doc_id`` and ``other_id``, and their ``similarity``."""
        probe_results = self.visit(self._all_visits, _select_all_links)
        links = probe_results.select(
            "set_id", F.inline(F.arrays_zip("others", "similarities"))
        ).filter("set_id < others")
        canonical_ids = (
            self.rows.select("set_id", "original_id")
            .distinct()
            .join(self.sets.select("set_id"), "set_id", "semi")
        )
        left_ids = LookupTable.stage(canonical_ids, "set_id")
        right_ids = LookupTable(
            left_ids.frame.toDF("others", "other_id"), "others", size=left_ids.size()
        )
        sorted_ids = F.sort_array(F.array("original_id", "other_id"))
        resolved_links = lookup(stage(links).frame, left_ids, right_ids)
        return resolved_links.select(sorted_ids[0], sorted_ids[1], "similarities").toDF(
            "doc_id", "other_id", "similarity"
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches, without writing pairs."""
        probe_results = self.visit(self._all_visits, _select_no_links)
        counts = LookupTable.stage(
            probe_results.groupBy("set_id").agg(F.sum("n_linked").alias("n_linked")),
            "set_id",
        )
        return lookup(self.rows, counts).selectExpr(
            "doc_id", "coalesce(n_linked, copies) - 1 AS n_links"
        )

    def visit(self, probes: DataFrame, reporter: LinkSelectorFactory) -> DataFrame:
        """Run each (``set_id``, ``group``) probe, returning ``opened``, the matching row count and selected links."""
        probes, _ = stage(probes)
        probe_sets = self.sets.select("set_id", "tokens").join(
            probes.hint("shuffle_hash"), "set_id"
        )
        cells = colocate_in_cells(
            self.matrix, probe_sets, "group", "set_id", like=probes
        )
        kernel = partial(_probe_group, self.threshold, reporter)
        return map_groups(
            cells, "cell", kernel, PROBE_RESULTS_SCHEMA, order=["is_visitor"]
        )

    def _spanning_links(self, probes: DataFrame) -> DataFrame:
        links = self.visit(probes, _select_spanning_links).selectExpr(
            "set_id AS node", "explode(others) AS other"
        )
        return stage(links.filter("node != other")).frame

    @cached_property
    def _all_visits(self) -> DataFrame:
        """Probes that find every link in both directions, built by treating each set as its own component."""
        postings = self._open_lists(self.index.withColumn("component", F.col("set_id")))
        return _build_probes(postings, postings)

    def _open_lists(self, postings: DataFrame) -> DataFrame:
        """Return pruned posting lists such that similar sets in different components always share one.

        At least one set in each such pair is outside the list's ``main`` component.
        """
        mixed_postings = _multi_component_postings(postings)
        part_stats = mixed_postings.groupBy("part").agg(
            F.count_distinct("group").alias("groups"), F.min("size").alias("smallest")
        )
        hot_keys = LookupTable.stage(
            part_stats.filter(f"groups > {SMALL_GROUP_COUNT}"), "part"
        )
        if not hot_keys.stats["rows"]:
            return mixed_postings
        hot_postings = lookup(mixed_postings, hot_keys, how="inner")
        overlap = F.coalesce("overlap", F.lit(0))
        may_match = meets_threshold(
            self.threshold, overlap, F.col("size"), F.greatest("smallest", overlap)
        )
        hot_postings = lookup(
            hot_postings, self._overlaps_with_others(hot_postings)
        ).filter(~F.expr(OUTSIDE_MAIN_COMPONENT_SQL) | may_match)
        reindexed = self._thinned(
            _multi_component_postings(hot_postings.select("part", *MEMBER_COLUMNS))
        )
        return (
            lookup(mixed_postings, hot_keys, how="left_anti")
            .select(*reindexed.columns)
            .union(reindexed)
        )

    def _thinned(self, postings: DataFrame) -> DataFrame:
        """Repeatedly reindex the sets on more and larger parts, while reindexing is cheaper than probing.

        Near duplicates share more posting lists with each round, so the cost to beat is the lowest seen so far.
        """
        best_postings, min_cost = postings, math.inf
        metrics = {
            "tokens": "coalesce(sum(size), 0)",
            "groups": "approx_count_distinct(group)",
        }
        for strength in count(3, 2):
            members = LookupTable.stage(
                postings.select(*MEMBER_COLUMNS).distinct(), "set_id", **metrics
            )
            part_costs = postings.groupBy("part").agg(
                F.expr(
                    f"count(DISTINCT group) * sum(size * double({OUTSIDE_MAIN_COMPONENT_SQL})) AS n"
                )
            )
            estimated_keys = (
                members.stats["tokens"]
                * (1 / self.threshold - 1)
                * (2**strength - 1)
                / strength
            )
            if (
                cost := compute_metrics(part_costs, n="coalesce(sum(n), 0)")["n"]
            ) < min_cost:
                best_postings, min_cost = postings, cost
            full_scan_cost = members.stats["tokens"] * members.stats["groups"]
            if (
                min(min_cost, full_scan_cost)
                <= TOKENS_PER_LISTING + TOKENS_PER_KEY * estimated_keys
            ):
                return best_postings
            sets = lookup(
                self.sets.select("set_id", "tokens"), members, how="inner", even=True
            )
            keyed_sets, _ = stage(
                map_batches(
                    sets,
                    partial(_explode_covering_keys, self.threshold, strength),
                    COVERING_SCHEMA,
                )
            )
            postings = _multi_component_postings(
                keyed_sets.select(F.explode("parts").alias("part"), *MEMBER_COLUMNS)
            )
            discard(keyed_sets)

    def _overlaps_with_others(self, postings: DataFrame) -> LookupTable:
        """Compute each non-main set's ``overlap`` with the token union of all other components in ``postings``."""
        set_components = postings.groupBy("set_id", "component").agg(
            F.expr("bool_or(component != main) AS is_stray")
        )
        sets = lookup(
            self.sets,
            LookupTable.stage(set_components, "set_id"),
            how="inner",
            even=True,
        )
        schema = "set_id BIGINT, component BIGINT, token BIGINT"
        by_token = map_batches(sets, _explode_tokens, schema).groupBy("token")
        by_token = by_token.agg(F.expr("min(component) < max(component) AS is_common"))
        shared_tokens = LookupTable.stage(
            by_token.filter("is_common").select("token"), "token"
        )
        overlaps = lookup(
            map_batches(sets.filter("is_stray"), _explode_tokens, schema),
            shared_tokens,
            how="left_semi",
        )
        return LookupTable.stage(
            overlaps.groupBy("set_id").agg(F.count("*").alias("overlap")), "set_id"
        )


def _compute_sketches(
    shingle_words: int, threshold: Fraction, rows: pa.RecordBatch
) -> Columns:
    sets = shingle_sets(rows["text"], shingle_words)
    starts = sets.offsets[:-1]
    sizes = np.diff(sets.offsets)
    padded_hashes = np.pad(sets.hashes, (0, 1))
    families = splitmix64(padded_hashes[starts]) + padded_hashes[starts + (sizes > 1)]
    row_indices, min_shared_parts, keys, offsets = part_keys(sets, threshold)
    cuts = pa.StructArray.from_arrays(
        [min_shared_parts, pa.ListArray.from_arrays(offsets, keys)], ["needed", "parts"]
    )
    sketch = (
        sizes,
        sets.fingerprints(),
        families.view(np.int64),
        list_array(cuts, row_indices, len(rows)),
    )
    return rows["doc_id"], rows["variant"], *sketch


def _with_set_ids(sketches: DataFrame) -> DataFrame:
    """Add ``set_id`` (the first row number with an identical set), ``copies`` and ``original_id`` to each row."""
    by_fingerprint = sketches.filter("size > 0").groupBy("fingerprint")
    by_fingerprint = by_fingerprint.agg(
        F.min("row_no").alias("first_row"),
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("n"),
    )
    return lookup(
        sketches, LookupTable.stage(by_fingerprint.filter("n > 1"), "fingerprint")
    ).selectExpr(
        "* EXCEPT (fingerprint, first_row, first_id, n)",
        "coalesce(first_row, row_no) AS set_id",
        "coalesce(first_id, doc_id) AS original_id",
        "coalesce(n, 1) AS copies",
    )


def _select_rarest_parts(distinct_sets: DataFrame) -> LookupTable:
    """Return the ``parts`` to index and the ``centrality`` of each set that shares enough parts with other sets.

    This is a prefix filter: if two sets share ``needed`` parts, the rarest shared part is not among the
    ``needed - 1`` most frequent of either. A set has high centrality if its parts are frequent, as is the case
    for the source text of a cluster of near duplicates.
    """
    cuts = distinct_sets.select("set_id", F.inline("cuts"))
    keys = cuts.select(
        "set_id",
        "needed",
        F.size("parts").alias("cut"),
        F.explode("parts").alias("part"),
    )
    shared_parts = LookupTable.stage(
        keys.groupBy("part").count().filter("count > 1"), "part"
    )
    by_cut = lookup(keys, shared_parts, how="inner", shuffle=True).groupBy(
        "set_id", "cut", "needed"
    )
    ranked = by_cut.agg(
        F.expr("sort_array(collect_list(struct(count, part))).part AS parts"),
        F.expr("sum(count) n"),
    )
    rarest = ranked.filter("size(parts) >= needed").groupBy("set_id")
    rarest = rarest.agg(
        F.expr(
            "flatten(collect_list(slice(parts, 1, size(parts) - needed + 1))) AS parts"
        ),
        F.expr("avg(n / cut) AS centrality"),
    )
    table = LookupTable.stage(rarest, "set_id")
    discard(shared_parts.frame)
    return table


def _assign_groups(sets: DataFrame, group_places: int) -> DataFrame:
    """Assign each set a ``group`` by ``family``, salting oversized families across several groups."""
    total_slots = F.sum(1 + F.col("size") / TOKENS_PER_SLOT)
    oversized_families = (
        sets.groupBy("family")
        .agg(F.ceil(total_slots / group_places).alias("ways"))
        .filter("ways > 1")
    )
    group = F.expr("xxhash64(family, pmod(xxhash64(set_id), ways))")
    return stage(
        lookup(sets, LookupTable.stage(oversized_families, "family")).withColumn(
            "group", group
        )
    ).frame


def _tokenize(shingle_words: int, rows: pa.RecordBatch) -> Columns:
    return rows["set_id"], binary_array(*shingle_sets(rows["text"], shingle_words))


def _explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for rows in split_batches(batches, "tokens"):
        sets = ShingleSets.read(rows["tokens"])
        row_indices = np.repeat(np.arange(len(rows)), np.diff(sets.offsets))
        yield rows["set_id"].take(row_indices), rows["component"].take(
            row_indices
        ), sets.hashes.view(np.int64)


def _build_group_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = pa.concat_batches(list(batches))
    sets = ShingleSets.read(rows["tokens"])
    group = TokenGroup.of(sets)
    members = np.stack([rows["set_id"], rows["copies"], np.diff(sets.offsets)])
    yield rows["group"][:1], [members.tobytes()], [group.union.tobytes()], [
        group.bitmaps.tobytes()
    ]


def _with_components(sets: DataFrame, roots: LookupTable) -> DataFrame:
    with_roots = lookup(sets.withColumn("node", F.col("set_id")), roots)
    return with_roots.selectExpr(
        *(f"`{name}`" for name in sets.columns), "coalesce(root, node) AS component"
    )


def _explode_covering_keys(
    threshold: Fraction, strength: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows in split_batches(
        batches, "tokens", max(HASH_BATCH_BYTES * 64 >> strength, 1)
    ):
        row_indices, keys = covering_keys(
            ShingleSets.read(rows["tokens"]), threshold, strength
        )
        yield *rows.select(MEMBER_COLUMNS).columns, list_array(
            keys, row_indices, len(rows)
        )


def _multi_component_postings(postings: DataFrame) -> DataFrame:
    """Stage the posting lists that span multiple components, adding each list's largest component as ``main``."""
    by_part = postings.groupBy("part", "component").count().groupBy("part")
    by_part = by_part.agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        F.count("*").alias("n"),
    )
    return stage(
        lookup(
            postings,
            LookupTable.stage(by_part.filter("n > 1").drop("n"), "part"),
            how="inner",
        )
    ).frame


def _cross_component_probes(postings: DataFrame) -> DataFrame:
    return _build_probes(postings.filter(OUTSIDE_MAIN_COMPONENT_SQL), postings)


def _build_probes(probe_postings: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the distinct pairs of a probing set and a group that share a posting list."""
    groups = LookupTable(
        stage(postings.select("part", "group").distinct()).frame, "part", repeats=True
    )
    return (
        lookup(probe_postings.select("part", "set_id"), groups, how="inner")
        .select("set_id", "group")
        .distinct()
    )


def _probe_group(
    threshold: Fraction,
    reporter: LinkSelectorFactory,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Load the group from the first row, then stream the remaining rows against it as probes."""
    group = None
    for batch in batches:
        if group is None:
            members, union, bitmaps = (
                batch[name][0].as_py() for name in ("members", "union", "bitmaps")
            )
            ids, copies, sizes = np.frombuffer(members, np.int64).reshape(3, -1)
            group = TokenGroup(
                np.frombuffer(union, np.uint64),
                np.frombuffer(bitmaps, np.uint64).reshape(len(ids), -1),
            )
            select_links, batch = reporter(len(ids)), batch[1:]
        results = []
        for query in ShingleSets.read(batch["tokens"]).each():
            overlap = group.overlap(query)
            if not meets_threshold(
                threshold, np.minimum(len(overlap), sizes), len(query), sizes
            ).any():
                results.append((False, 0, [], []))
                continue
            shared_counts = group.open(overlap)
            matches = np.flatnonzero(
                meets_threshold(threshold, shared_counts, len(query), sizes)
            )
            selected = select_links(matches)
            results.append(
                (
                    True,
                    copies[matches].sum(),
                    ids[selected],
                    (shared_counts / (len(query) + sizes - shared_counts))[selected],
                )
            )
        if results:
            yield batch["set_id"], *zip(*results)


def _select_all_links(members: int) -> Callable[[np.ndarray], np.ndarray]:
    return lambda matches: matches


def _select_no_links(members: int) -> Callable[[np.ndarray], np.ndarray]:
    return lambda matches: matches[:0]


def _select_spanning_links(members: int) -> Callable[[np.ndarray], np.ndarray]:
    """Return a selector that keeps one link per component of members, as connected by earlier probes."""
    labels = np.arange(members)

    def select_links(matches: np.ndarray) -> np.ndarray:
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        if len(matched_labels) > 1:
            labels[np.isin(labels, matched_labels)] = matched_labels[0]
        return matches[first_indices]

    return select_links
