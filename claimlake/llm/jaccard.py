"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Deduplicate documents with identical shingle sets into a single set.
2. Prune sets that cannot have a match because too many of their lowest hashes are unique to them.
3. Sort the shingles of the remaining sets in a global order, rarest first.
4. Partition sets with overlapping prefixes into bounded cells. A set probes every cell that shares one
   of its prefix shingles; by the prefix filter, no other cell can contain a match.
5. Index each cell as a trie and search it with all of its probe sets in one batch.

When only connected components are needed, each large family (a block of sets grouped by prefix) is first
compared with its most representative set, the centre. Sets that match the centre form a core. They are
already in one component, so they are only compared with sets outside that core.

All filters are lossless. Shingles are compared by 56-bit hashes and sets by 128-bit digests.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import whole_text
from claimlake.llm.prefix_tree import PrefixTree
from claimlake.llm.words import Words
from claimlake.llm.workers import with_arrow_columns
from claimlake.operators import aggregate
from claimlake.operators.graphs import connected_components
from claimlake.operators.joins import lookup
from claimlake.operators.versions import latest_per_key
from claimlake.session import default_settings
from claimlake.sources.scratch import materialize, staged

# Join key that identifies a document even if its id is null or duplicated.
_LOCATOR = "concat_ws(':', doc_id, xxhash64(text)) AS locator"
_PREFIX_MARGIN = Fraction(1, 10)
# Every step materializes its result, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Split a family into up to 16 cells for parallelism, and into more only to bound memory.
_NUM_PARTS_EXPR = (
    "ceil(greatest(least(count(*) / 128, 16), count(*) / 2048, sum(n_shingles) / 1e6))"
)
# Mean log frequency of a set's shingles, read from the high bits of its tokens.
_TYPICALITY = "aggregate(tokens, 0L, (total, token) -> total + shiftright(token, 56)) / n_shingles"


def _ceil_fraction(fraction: Fraction, count_expr: str) -> str:
    """Build a SQL expression for `ceil(fraction * count_expr)` using integer arithmetic."""
    return f"(({count_expr} * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator})"


def _with_shingles(
    docs: DataFrame, width: int, limit_fn: Callable[[int], int]
) -> DataFrame:
    """Add each shingle set's size, its digest and its lowest `limit_fn(size)` hashes as `shingles`."""

    def compute_shingles(texts: pa.Array) -> tuple:
        words = Words(pc.ascii_lower(texts))
        hashes = (words.windows(width)[0] >> 8).view(np.int64)
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            doc_hashes = np.sort(
                hashes[start : min(end, max(end - width + 1, start + 1))]
            )
            sets.append(
                np.concatenate(
                    [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
                )
            )
        lowest_hashes = [shingles[: limit_fn(len(shingles))] for shingles in sets]
        return (
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            lowest_hashes,
        )

    return with_arrow_columns(
        docs,
        compute_shingles,
        "n_shingles long, digest binary, shingles array<long>",
        whole_text("text"),
    )


def _split_into_parts(rows: DataFrame, key: str) -> DataFrame:
    """Add a `part` salt column that splits each key's sets into partitions of bounded size."""
    skewed_keys = aggregate(rows, [key], parts=_NUM_PARTS_EXPR).filter("parts > 1")
    return lookup(rows, skewed_keys, key).selectExpr(
        *rows.columns, "pmod(xxhash64(set_id), coalesce(parts, 1)) AS part"
    )


def _get_probe_cells(home_cells: DataFrame) -> DataFrame:
    """Return the cells that each set probes. Each pair of cells is probed in one direction only."""
    prefixes = home_cells.selectExpr(
        "set_id", "n_shingles", "home", "centre", "explode(prefix) AS token"
    )
    cells = prefixes.selectExpr("token", "home AS cell", "centre AS core").distinct()
    non_core_probes = lookup(
        prefixes.filter("centre IS NULL"), cells, "token", how="inner"
    )
    # Join core members to cores before cells to avoid fanning out over the many cells of their own core.
    cores = lookup(
        prefixes, cells.select("token", "core").distinct(), "token", how="inner"
    )
    core_probes = lookup(
        cores.filter("core < centre"), cells, "token", "core", how="inner"
    )
    probes = non_core_probes.filter("cell <= home OR core IS NOT NULL").unionByName(
        core_probes
    )
    return probes.selectExpr(
        "cell", "set_id", "n_shingles", "cell = home AS at_home"
    ).distinct()


def _placements(families: DataFrame) -> DataFrame:
    """Assign sets to tiles. A tile is one `cell` paired with one `part` of its probe sets.

    Sets with a non-null `centre` form their family's core and are assigned to separate cells.
    """
    salted = _split_into_parts(
        families.withColumn("family", F.expr("coalesce(-1 - centre, family)")), "family"
    )
    home_cells = materialize(salted.selectExpr("*", "xxhash64(family, part) AS home"))
    probes = materialize(
        _split_into_parts(materialize(_get_probe_cells(home_cells)), "cell")
    )
    home_probes = probes.filter("at_home").selectExpr(
        "cell", "set_id", "part AS own_part"
    )
    core_sets = home_cells.filter("centre IS NOT NULL").selectExpr(
        "home", "set_id", "NULL"
    )
    indexed_sets = lookup(
        home_probes.union(core_sets),
        probes.select("cell", "part").distinct(),
        "cell",
        how="inner",
    )
    return indexed_sets.selectExpr(
        "cell", "part", "set_id", "true AS stored", "part <=> own_part AS visits"
    ).union(
        probes.filter("NOT at_home").selectExpr(
            "cell", "part", "set_id", "false", "true"
        )
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row index, matching row indices, overlaps) for a tile. Each pair occurs once across the join."""
    sets = tile["tokens"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    is_indexed = tile["stored"].to_numpy()
    indexed_rows = np.flatnonzero(is_indexed)
    probe_rows = np.flatnonzero(tile["visits"].to_numpy())
    tree = PrefixTree(sets[indexed_rows], sizes[indexed_rows])
    for set_index, probe_indices, overlaps in tree.search(
        sets[probe_rows], sizes[probe_rows], threshold
    ):
        row = indexed_rows[set_index]
        matches = probe_rows[probe_indices]
        is_new_pair = ~is_indexed[matches] | (matches > row)
        yield row, matches[is_new_pair], overlaps[is_new_pair]


class JaccardJoin:
    """Find pairs of `docs` whose shingle sets have a Jaccard similarity of at least `threshold`.

    A document's shingles are its distinct n-grams of `width` words, after ASCII lowercasing. A shorter
    text is a single shingle; a null or blank text has none and never matches. Only `doc_id` and `text`
    are read. The constructor runs the filters eagerly; `groups` and `pairs` then search the tries.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "the width is at least 1, and the threshold above 0 and at most 1"
            )
        self._spark = docs.sparkSession
        self._texts = docs.selectExpr("doc_id", _LOCATOR, "text")
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._least_overlap = _ceil_fraction(self._threshold, "n_shingles")
        with default_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            with staged(self._spark, self._heads()) as hash_prefixes:
                self._documents = materialize(hash_prefixes.drop("shingles"))
                self._sets = materialize(self._different_sets())
                candidates = materialize(self._candidates(hash_prefixes))
            self._ordered = self._in_global_order(candidates)
            self._families = materialize(self._in_families())
        self._no_cores = self._families.selectExpr("set_id", "set_id AS centre").limit(
            0
        )

    def _heads(self) -> DataFrame:
        threshold = self._threshold

        def get_prefix_length(size: int) -> int:
            return size - math.ceil(threshold * size) + math.ceil(_PREFIX_MARGIN * size)

        shingled = _with_shingles(self._texts, self._width, get_prefix_length)
        return shingled.drop("text").withColumn("row", F.monotonically_increasing_id())

    def _different_sets(self) -> DataFrame:
        non_empty = self._documents.filter("n_shingles > 0")
        return aggregate(
            non_empty,
            ["digest"],
            set_id="min(row)",
            copies="count(*)",
            first_id="min(doc_id)",
        )

    def _candidates(self, hash_prefixes: DataFrame) -> DataFrame:
        """Return the sets that may have a match, each with one representative document.

        A hash prefix holds a set's lowest hashes: as many as a matching set may lack, plus a margin.
        The prefixes of two matching sets therefore overlap by at least the smaller margin.
        """
        deduplicated = latest_per_key(hash_prefixes, ["digest"], ["row"])
        postings = deduplicated.selectExpr("row", "explode(shingles) AS shingle")
        row_ranges = aggregate(postings, ["shingle"], row="min(row)", last="max(row)")
        unshared = aggregate(row_ranges.filter("row = last"), ["row"], own="count(*)")
        prefix_len = f"least(n_shingles, n_shingles - {self._least_overlap} + {_ceil_fraction(_PREFIX_MARGIN, 'n_shingles')})"
        set_stats = (
            self._sets.selectExpr("set_id AS row")
            .join(self._documents, "row")
            .join(unshared, "row", "left")
        )
        candidates = set_stats.filter(
            f"{prefix_len} - coalesce(own, 0) >= {_ceil_fraction(_PREFIX_MARGIN, self._least_overlap)}"
        )
        return candidates.selectExpr("locator", "row AS set_id")

    def _in_global_order(self, candidates: DataFrame) -> DataFrame:
        """Encode each candidate's shared shingles as sorted `tokens`, with log frequency in the high bits."""
        texts = latest_per_key(self._texts, ["locator"], ["1"]).join(
            candidates, "locator"
        )
        full_sets = _with_shingles(texts, self._width, lambda size: size).select(
            "set_id", "n_shingles", "shingles"
        )
        with staged(self._spark, full_sets) as sets:
            postings = sets.selectExpr(
                "set_id", "n_shingles", "explode(shingles) AS shingle"
            )
            shared_shingles = aggregate(
                postings, ["shingle"], holders="count(*)"
            ).filter("holders > 1")
            ordered = aggregate(
                lookup(postings, shared_shingles, "shingle", how="inner"),
                ["set_id", "n_shingles"],
                tokens="sort_array(collect_list(shiftleft(bigint(2 * log2(holders)), 56) | shingle))",
            )
            return materialize(ordered.filter(f"size(tokens) >= {self._least_overlap}"))

    def _in_families(self) -> DataFrame:
        """Return each set's shared `prefix` tokens and its `family`, the minimum set id with one in its prefix."""
        prefixes = self._ordered.selectExpr(
            "set_id",
            "n_shingles",
            f"explode(slice(tokens, 1, size(tokens) - {self._least_overlap} + 1)) AS token",
        )
        shared_tokens = aggregate(
            prefixes, ["token"], first="min(set_id)", last="max(set_id)"
        ).filter("first != last")
        matched = lookup(prefixes, shared_tokens, "token", how="inner")
        return aggregate(
            matched,
            ["set_id", "n_shingles"],
            family="min(first)",
            prefix="collect_list(token)",
        )

    def _cores(self) -> DataFrame:
        """Return each multi-cell family's most representative set as `centre`, with the sets that match it."""
        large_families = aggregate(
            self._families, ["family"], parts=_NUM_PARTS_EXPR
        ).filter("parts > 1")
        member_ids = materialize(
            lookup(
                self._families.select("set_id", "family"),
                large_families,
                "family",
                how="inner",
            )
        )
        members = member_ids.join(self._ordered, "set_id")
        centre_expr = (
            f"max_by(struct(set_id, n_shingles, tokens), struct({_TYPICALITY}, set_id))"
        )
        centres = materialize(aggregate(members, ["family"], centre=centre_expr))
        overlaps = lookup(members, centres, "family").selectExpr(
            "*", "bigint(size(array_intersect(tokens, centre.tokens))) AS overlap"
        )
        min_overlap = _ceil_fraction(
            self._threshold, "(n_shingles + centre.n_shingles - overlap)"
        )
        core_sets = overlaps.filter(
            f"set_id = centre.set_id OR overlap >= {min_overlap}"
        )
        return materialize(core_sets.selectExpr("set_id", "centre.set_id AS centre"))

    def _search(
        self,
        cores: DataFrame,
        summarize: Callable[[pa.Table, Iterator], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `summarize` to each tile and its similar pairs. Pairs within the same core are skipped."""
        threshold = self._threshold

        def search_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("set_id")
            return summarize(tile, _find_similar_pairs(tile, threshold))

        with default_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            placements = _placements(self._families.join(cores, "set_id", "left"))
        tiles = placements.join(self._sets.select("set_id", "copies"), "set_id").join(
            self._ordered, "set_id"
        )
        return materialize(
            tiles.groupBy("cell", "part").applyInArrow(search_tile, schema)
        )

    def pairs(self) -> DataFrame:
        """Return every matching pair of distinct sets, as the `set_first_id` of each and their `similarity`."""

        def build_pairs(tile: pa.Table, similar_pairs: Iterator) -> pa.Table:
            ids = tile["set_id"].to_numpy()
            sizes = tile["n_shingles"].to_numpy()
            batches = [(ids[:0], ids[:0], np.empty(0))]
            for row, matches, overlaps in similar_pairs:
                similarity = overlaps / (sizes[row] + sizes[matches] - overlaps)
                batches.append(
                    (ids[row].repeat(len(matches)), ids[matches], similarity)
                )
            return pa.table(
                [np.concatenate(chunks) for chunks in zip(*batches)],
                ["one", "other", "similarity"],
            )

        edges = self._search(
            self._no_cores, build_pairs, "one long, other long, similarity double"
        )
        for side in ("one", "other"):
            edges = lookup(
                edges,
                self._sets.selectExpr(f"set_id AS {side}", f"first_id AS {side}_id"),
                side,
            )
        sorted_ids = "array_sort(array(one_id, other_id))"
        return edges.selectExpr(
            f"{sorted_ids}[0] AS doc_id", f"{sorted_ids}[1] AS other_id", "similarity"
        )

    def _grouped(self, cores: DataFrame) -> DataFrame:
        """Return each document with its `component` and `n_links`, not counting pairs within the same core.

        Each tile emits one row per set instead of one per pair.
        """

        def build_spanning_forest(tile: pa.Table, similar_pairs: Iterator) -> pa.Table:
            ids = tile["set_id"].to_numpy()
            copies = tile["copies"].to_numpy()
            roots = np.arange(len(ids))
            degrees = np.zeros(len(ids), np.int64)
            for row, matches, _ in similar_pairs:
                degrees[row] += copies[matches].sum()
                degrees[matches] += copies[row]
                if (roots[matches] != roots[row]).any():
                    roots[np.isin(roots, roots[matches])] = roots[row]
            return pa.table(
                {"source": ids, "target": ids[roots], "partners": degrees}
            ).filter(degrees > 0)

        tile_edges = self._search(
            cores, build_spanning_forest, "source long, target long, partners long"
        )
        edges = tile_edges.union(cores.selectExpr("set_id", "centre", "0L"))
        vertices = aggregate(edges, ["source AS set_id"], partners="sum(partners)")
        components = connected_components(vertices, edges, "set_id", "component").join(
            vertices, "set_id"
        )
        members = materialize(
            components.join(self._sets.select("set_id", "first_id", "digest"), "set_id")
        )
        labelled = lookup(
            members,
            aggregate(members, ["component"], least_id="min(first_id)"),
            "component",
        )
        sets = self._sets.join(
            labelled.select("digest", "component", "partners", "least_id"),
            "digest",
            "left",
        )
        return lookup(self._documents, sets, "digest").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(least_id, first_id, doc_id) AS component_id",
            "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
            "coalesce(first_id, doc_id) AS set_first_id",
            "coalesce(component, set_id, row) AS component",
            "locator",
        )

    def groups(self) -> DataFrame:
        """Return one row per document: `doc_id`, `n_shingles`, `component_id`, `n_links` and `set_first_id`.

        `component_id` is the minimum id in the document's connected component, including its own, and
        `set_first_id` is the minimum id with an identical shingle set. `n_links` counts all other matching
        rows, including duplicates of this one. A row with a null id matches normally but supplies no component id.
        """
        return self._grouped(self._no_cores).drop("component", "locator")

    def first_of_groups(self, docs: DataFrame) -> DataFrame:
        """Return the row of the joined `docs` with the minimum id per component. Duplicate rows are kept once."""
        with default_settings(self._spark, _SHUFFLE_CLEANUP_CONF):
            cores = self._cores()
        representatives = latest_per_key(
            self._grouped(cores), ["component"], ["doc_id NULLS LAST", "locator"]
        )
        tiebreaker = F.to_json(F.struct("*").dropFields("text")).alias("others")
        packed = docs.select(F.expr(_LOCATOR), tiebreaker, F.struct("*").alias("row"))
        deduplicated = latest_per_key(packed, ["locator"], ["others"])
        return deduplicated.join(representatives, "locator", "semi").select("row.*")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unmodified row per near-duplicate cluster. Texts without words never match and are kept."""
    return JaccardJoin(docs, width, threshold).first_of_groups(docs)
