"""Exact Jaccard similarity self-join on word shingles, using length and prefix filtering.

Similar sets have similar sizes and share one of their rarest shingles. Sets are therefore bucketed
into tiles keyed by size band and prefix shingle, and compared only within a tile: first with a
bitmap filter, then exactly on their sorted shingles. Large tiles are split into cells of bounded
size. Identical texts are deduplicated before the join and represented by their smallest id.

Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
A text shorter than the shingle width produces a single shingle containing all its words.
"""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from standpipe.llm import shingle_sets as kernels
from standpipe.llm.blocks import DocumentBlocks
from standpipe.llm.rows import ROW_COLUMN, named, pack_rows, row_key, unpack_rows
from standpipe.operators.graphs import components, add_root_column
from standpipe.operators.skew import broadcast_if_small, skew_join
from standpipe.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
SETS_PER_CELL = 128

_MIN_BAND_RATIO = 1.25


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Return all similar pairs of distinct texts as ids `a` < `b` with their Jaccard `similarity`.

    Each text is identified by its smallest id, the `first_id` of `group_near_duplicates`. A group of
    n near-duplicates yields about n^2/2 pairs, so prefer that function if only the groups are needed.
    """
    join = _SimilarityJoin(docs, shingle_words, threshold, cell_sets)
    return join.links(join.open_pairs(join.entries.withColumn("group", col("doc_id"))))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Group documents into connected components of pairs with similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
    group) and `first_id` (the smallest id with identical text). Each set is first compared with the
    leader of each of its tiles, then with all sets in those tiles that are not yet in its group.
    No similar pair is missed, and n near-duplicates need only about n comparisons.

    A null or wordless text has no shingles and forms a singleton group. The threshold is inclusive.
    Rows with the same id share a group. Rows with a null id are excluded from matching and get a
    null `n_shingles` and `component_id`. Empty input gives empty output; other columns are ignored.
    """
    join = _SimilarityJoin(docs, shingle_words, threshold, cell_sets)
    roots = components(join.links(join.leader_pairs()))
    grouped_entries = materialize(
        add_root_column(join.entries, roots, "doc_id", "group")
    )
    roots = components(join.links(join.open_pairs(grouped_entries)), roots)

    sets = add_root_column(
        join.sets.select("doc_id", "key", "size"), roots, "doc_id", "root"
    )
    representatives = sets.withColumnsRenamed(
        {"doc_id": "first_id", "key": "first_key"}
    )
    is_matchable = isnotnull("doc_id") & (col("size") > 0)
    return skew_join(
        join.members, representatives, ["first_id", "first_key"], "left"
    ).select(
        "doc_id",
        when(isnotnull("doc_id"), col("size")).alias("n_shingles"),
        when(is_matchable, col("root")).otherwise(col("doc_id")).alias("component_id"),
        "first_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return, unchanged, the rows whose id is null or the smallest in their near-duplicate group.

    Rows with the same id and text are deduplicated deterministically, provided the text contains
    words. Different texts that share an id are kept or dropped together.
    """
    is_duplicate = col("component_id") < col("doc_id")
    duplicate_ids = materialize(
        group_near_duplicates(docs, shingle_words, threshold)
        .filter(col("n_shingles") > 0)
        .groupBy("doc_id")
        .agg(*named(is_later=bool_or(is_duplicate), is_reused=count("*") > 1))
        .filter(col("is_later") | col("is_reused"))
    )
    duplicate_ids = broadcast_if_small(duplicate_ids)
    rows = pack_rows(docs, doc_id=col("doc_id"), key=row_key())
    unique_rows = skew_join(rows, duplicate_ids, "doc_id", "left_anti")
    deduplicated_rows = (
        skew_join(rows, duplicate_ids.filter(~col("is_later")), "doc_id", "left_semi")
        .groupBy("key")
        .agg(min_by(ROW_COLUMN, xxhash64(to_json(ROW_COLUMN))).alias(ROW_COLUMN))
    )
    return unpack_rows(
        unique_rows.select(ROW_COLUMN).union(deduplicated_rows.select(ROW_COLUMN))
    )


class _SimilarityJoin:
    """Candidate generation and verification for the similarity self-join.

    `sets` holds the materialized shingle sets of the distinct texts. `entries` holds those with a
    non-empty prefix, which are assigned to tiles.
    """

    def __init__(self, docs: DataFrame, width: int, threshold: float, cell_sets: int):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold lies above 0 and up to 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.cell_sets = cell_sets
        blocks = DocumentBlocks(docs)
        self.members = blocks.members
        build_sets = partial(kernels.shingle_sets, width=width)
        describe_sets = partial(
            kernels.describe_sets, width=width, threshold=self.threshold
        )
        self.sets = materialize(
            blocks.with_counts(
                lambda texts: build_sets(texts)[0], describe_sets, kernels.SETS_SCHEMA
            )
        )
        self._with_prefix = self.sets.filter(F.size("prefix") > 0)
        self.entries = self._with_prefix.drop("key", "shingles")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs and return those that meet the threshold, with their `similarity`."""
        pairs = pairs.distinct()
        sets = self._with_prefix.select("doc_id", "bitmap", "shingles")
        for side in "ba":
            pairs = skew_join(
                pairs, sets.toDF(side, f"{side}_bitmap", f"{side}_shingles"), side
            )
        verify_pairs = partial(kernels.verify_pairs, threshold=self.threshold)
        return pairs.mapInArrow(verify_pairs, kernels.LINKS_SCHEMA)

    def leader_pairs(self) -> DataFrame:
        """Pair each set with each of its tiles' leaders: the set with the lowest unique-shingle ratio."""
        assignments = self._places(self.entries)
        sort_key = struct(col("n_private") / col("size"), "doc_id")
        leaders = (
            assignments.filter("is_home")
            .groupBy("tile")
            .agg(F.min(sort_key)["doc_id"].alias("a"))
        )
        pairs = skew_join(
            assignments.select("tile", col("doc_id").alias("b")), leaders, "tile"
        )
        return pairs.select("a", "b").filter(col("a") != col("b"))

    def open_pairs(self, entries: DataFrame) -> DataFrame:
        """Return candidate pairs that share a tile, differ in `group` and pass the bitmap filter."""
        assignments = self._places(entries)
        tiles = broadcast_if_small(materialize(self._mixed_tiles(assignments)))
        member = struct("doc_id", "group", "size", "bitmap")
        tile_members = skew_join(
            assignments.select("tile", "doc_id", "group", "is_home"), tiles, "tile"
        )
        cells = (
            skew_join(
                tile_members, entries.select("doc_id", "size", "bitmap"), "doc_id"
            )
            .select("tile", member.alias("member"), inline(self._cells()))
            .groupBy("tile", "cell")
            .agg(
                collect_list(when(col("is_smaller"), col("member"))).alias("smaller"),
                collect_list(when(~col("is_smaller"), col("member"))).alias("larger"),
            )
        )
        scan_cells = partial(kernels.scan_cells, threshold=self.threshold)
        return cells.select("smaller", "larger").mapInArrow(
            scan_cells, kernels.PAIRS_SCHEMA
        )

    def _places(self, entries: DataFrame) -> DataFrame:
        """Assign sets to tiles, returning one row per set and `tile`.

        Every similar pair shares a tile where `is_home` is true for the smaller set. Such a tile is
        in that set's own size band and within its shorter indexing prefix, which suffices because the
        smaller set can have fewer unmatched shingles than the larger (Xiao, Wang, Lin and Yu 2008).
        """
        numer = self.threshold.numerator
        denom = self.threshold.denominator
        size = col("size")

        def size_band(n_shingles: Column) -> Column:
            return floor(
                log(n_shingles) / math.log(max(denom / numer, _MIN_BAND_RATIO))
            )

        in_index_prefix = (col("n_private") + col("rank")) * (denom + numer) <= size * (
            denom - numer
        )
        return (
            entries.withColumn(
                "band",
                explode(sequence(size_band(size * numer / denom), size_band(size))),
            )
            .select("*", posexplode("prefix").alias("rank", "shingle"))
            .withColumn("tile", xxhash64("shingle", "band"))
            .withColumn("is_home", in_index_prefix & (col("band") == size_band(size)))
        )

    def _mixed_tiles(self, assignments: DataFrame) -> DataFrame:
        """Return tiles with multiple groups, with their largest (`main`) group and cell grid dimensions."""
        group_stats = assignments.groupBy("tile", "group").agg(
            *named(
                n=count("*"),
                n_home=count_if("is_home"),
                roll=bit_xor(xxhash64("doc_id", "bitmap", "is_home")),
            )
        )
        main_group = F.max(struct("n", "group", "n_home"))
        side_counts = {
            "home": F.sum("n_home"),
            "outside": F.sum("n") - main_group["n"],
            "home_outside": F.sum("n_home") - main_group["n_home"],
            "inside": main_group["n"],
        }
        tiles = group_stats.groupBy("tile").agg(
            *named(roll=bit_xor("roll"), main=main_group["group"]),
            *(
                ceil(n_sets / self.cell_sets).alias(side)
                for side, n_sets in side_counts.items()
            ),
        )
        # Near-duplicates share many rare shingles, so deduplicate tiles by membership checksum (`roll`).
        return (
            tiles.filter((col("home") > 0) & (col("outside") > 0))
            .groupBy("roll", "main", *side_counts)
            .agg(F.min("tile").alias("tile"))
            .drop("roll")
        )

    @staticmethod
    def _cells() -> Column:
        """Return the tile cells that a set is replicated to. No cell pairs the main group with itself."""
        is_home = col("is_home")
        is_outside = col("group") != col("main")

        def assign_cells(
            grid: int, is_smaller: bool, condition: Column, side: str, other_side: str
        ) -> Column:
            def build_cell(other_bucket: Column) -> Column:
                bucket = pmod(xxhash64("doc_id"), col(side))
                row, column = (
                    (bucket, other_bucket) if is_smaller else (other_bucket, bucket)
                )
                cell_key = struct(*named(grid=lit(grid), row=row, column=column))
                return struct(*named(cell=cell_key, is_smaller=lit(is_smaller)))

            cells = transform(sequence(lit(0), col(other_side) - 1), build_cell)
            return when(condition & (col(other_side) > 0), cells).otherwise(array())

        return concat(
            assign_cells(0, True, is_home, "home", "outside"),
            assign_cells(0, False, is_outside, "outside", "home"),
            assign_cells(1, True, is_home & is_outside, "home_outside", "inside"),
            assign_cells(1, False, ~is_outside, "inside", "home_outside"),
        )
