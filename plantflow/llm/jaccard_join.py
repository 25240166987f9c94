"""Exact Jaccard self-join of texts on word n-grams, and the groups it forms.

Comparing every pair of documents is out of reach, so pairs meet only in
small tiles, and no pair at or above the threshold can miss all of its tiles:

1. A document becomes the sorted set of its n-gram fingerprints. Documents
   with equal sets are one from here on, so copies cost nothing.
2. Sets are banded by size. Two sets of sizes p and q whose similarity is at
   least t differ in at most (p + q)(1 - t)/(1 + t) n-grams. The fingerprint
   range is cut into parts, of which each set fills more than that, so some
   filled part is the same in both; a tile holds the sets of one band that
   agree on one part. The rare set that fills fewer parts also meets others
   of its sort through every single n-gram.
3. Members of a tile are compared by hashed bitmaps, whose bit counts bound
   the overlap from above; only pairs within the bound go on. Each tile first
   links its members to two of them, then those left in different groups.
4. The pairs that remain are decided by the exact overlap of their sets.

A tile of very many near copies therefore yields a number of pairs in
proportion to its members, not to their square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantflow.llm import textarrays as ta
from plantflow.llm.components import components
from plantflow.session import materialize, passing_tables

BAND_RATIO = 1.5
# Bits of the smallest bitmap; larger sets get one bit or more per n-gram.
BITMAP_BITS = 1024
# Parts beyond the number of n-grams in which two sets of a band may differ.
SPARE_PARTS = Fraction(11, 10)
# Members of a tile compared at once; a larger tile is cut into pairs of such blocks.
TILE_ROWS = 4096
# Tiles with more members are not packed with others. Packs take about PACK_PAIRS pairs to compare.
LARGE_TILE = 1024
PACK_PAIRS = 1 << 22

_SETS = "doc_id long, n_shingles long, set_key long, bands array<struct<band:int,bits:binary,parts:array<long>>>"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct fingerprints of its ``size``-word shingles.

    A-Z are lower-cased. A text with fewer words has one shingle, all of
    them; one without words, or null, has none.
    """
    for _, _, data, offsets in ta.chunks(texts):
        data = ta.LOWER[data]
        starts, ends, first = ta.words(data, offsets, ta.SPACED)
        hashes = ta.fingerprints(data, starts, ends)
        runs = np.arange(max(0, len(hashes) - size + 1))
        shingles = ta.fingerprints(hashes, runs, runs + size)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                s = np.sort(shingles[a : b - size + 1])
                yield s[np.append(True, s[1:] != s[:-1])]
            else:
                yield ta.fingerprints(hashes[a:b], np.zeros(1, int), np.full(1, b - a)) if b > a else hashes[:0]


@lru_cache(maxsize=None)
def _band(n: int) -> tuple[int, int]:
    """The band of sets of ``n`` shingles, and its largest size."""
    top, band = 1, 0
    while top < n:
        top, band = int(top * BAND_RATIO) + 1, band + 1
    return band, top


def _bands(s: np.ndarray, least: Fraction) -> list[dict]:
    """Bitmap and part fingerprints for each band in which the set may meet a partner."""
    out = []
    largest = int(len(s) / least)
    sizes = {*range(len(s), largest, len(s) // 8 + 1), largest}  # steps much shorter than a band
    for band, top in sorted({_band(size) for size in sizes}):
        differ = (1 - least) / (1 + least)
        parts = int((2 * top * differ + 1) * SPARE_PARTS) + 2
        part = ((s >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)  # rises with s
        cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        sums = np.append(np.uint64(0), np.cumsum(s * np.uint64(0x2545F4914F6CDD1D), dtype=np.uint64))
        ids = np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)
        keys = ta.mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ ta.mix(ids + np.uint64(1)))[cuts[1:] > cuts[:-1]]
        if len(keys) <= int((len(s) + min(top, largest)) * differ):
            keys = np.append(keys, ta.mix(s ^ ta.mix(ids[:1] + np.uint64(1 << 39))))
        width = max(BITMAP_BITS, 1 << (top - 1).bit_length())
        bits = np.zeros(width, np.uint8)
        bits[(s & np.uint64(0xFFFFFFFF)) % np.uint64(width)] = 1
        out.append({"band": band, "bits": np.packbits(bits).tobytes(), "parts": keys.view(np.int64)})
    return out


def _describe(size: int, least: Fraction):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(s), int(ta.mix(np.sum(ta.mix(s), keepdims=True, dtype=np.uint64)).view(np.int64)[0]), _bands(s, least) if len(s) else [])
                for s in shingle_sets(batch.column("text"), size)
            ]
            n, keys, bands = zip(*rows) if rows else ((), (), ())
            kind = pa.list_(pa.struct([("band", pa.int32()), ("bits", pa.binary()), ("parts", pa.list_(pa.int64()))]))
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands"])

    return describe


def _shingles(size: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return shingles


def _within_bound(least: float):
    def compare_all(tiles: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([compare(tile) for _, tile in tiles.groupby("part", sort=False)]).drop_duplicates()

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        """Pairs of different groups whose overlap may reach the threshold by size and bitmaps."""
        bits = np.frombuffer(b"".join(tile["bits"]), np.uint64).reshape(len(tile), -1)
        # Rows of a block on the diagonal are both left and right and meet once; else left rows meet right ones.
        ids, group, n, left, right = (tile[c].to_numpy() for c in ("id", "component", "n_shingles", "left", "right"))
        found = []
        for i in np.flatnonzero(left):
            other = np.flatnonzero((group != group[i]) & (~left | right & (ids > ids[i])))
            other = other[np.minimum(n[other], n[i]) >= least * np.maximum(n[other], n[i])]
            mine, theirs = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (bits[i] & ~bits[other], bits[other] & ~bits[i]))
            overlap = np.minimum(n[i] - mine, n[other] - theirs)
            near = other[overlap >= least * (n[i] + n[other] - overlap)]
            found.append(np.stack([np.full(len(near), ids[i]), ids[near]], axis=1))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame({"a": pairs.min(axis=1, initial=1 << 62), "b": pairs.max(axis=1, initial=-1)})

    return compare_all


def _may_link(least: float):
    def compare(n_a: pa.Array, bits_a: pa.Array, n_b: pa.Array, bits_b: pa.Array) -> pa.Array:
        """Whether the overlap of two sets may reach the threshold by size and bitmaps."""
        out = []
        for p, a, q, b in zip(n_a.to_pylist(), bits_a, n_b.to_pylist(), bits_b):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            overlap = min(p - int(np.bitwise_count(a & ~b).sum()), q - int(np.bitwise_count(b & ~a).sum()))
            out.append(overlap >= least * (p + q - overlap))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(compare, "boolean")


def _linked(pairs: DataFrame, docs: DataFrame, size: int, least: Fraction, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The pairs whose exact similarity is at least ``least``; only their documents' shingles are shuffled."""
    pairs = keep(pairs.where("a <> b").distinct(), "possible-links")
    compared = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    shingles = docs.join(compared, "doc_id", "left_semi").mapInArrow(_shingles(size), "doc_id long, shingles array<long>")
    shingles = keep(shingles, "shingles")
    for side in ("a", "b"):
        pairs = pairs.join(shingles.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    both = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    either = F.size("of_a") + F.size("of_b") - both
    return pairs.where(both * least.denominator >= either * least.numerator).select("a", "b")


def jaccard_groups(docs: DataFrame, size: int = 5, similarity: str = "0.8") -> DataFrame:
    """Group documents linked, directly or through others, by similar word n-gram sets.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns
    are ignored. Two documents link when the Jaccard similarity of their sets
    of ``size``-word shingles is at least ``similarity``, a decimal written as
    text so that the comparison is exact.

    Returns doc_id, n_shingles, component_id (the group's least doc_id). A
    document without words has no shingles and is its own group; so is one
    whose text is null. An empty table gives no rows.
    """
    least = Fraction(similarity)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with passing_tables(docs.sparkSession, "near-copies") as keep:
        return materialize(_groups(docs, size, least, keep), "near-copy-groups")


def _groups(docs: DataFrame, size: int, least: Fraction, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    with passing_tables(docs.sparkSession, "described-sets") as keep_briefly:
        described = keep_briefly(docs.mapInArrow(_describe(size, least), _SETS), "described-sets")
        sets = keep(described.drop("bands"), "shingle-sets")
        filled = described.where("n_shingles > 0")
        classes = keep(filled.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("id")), "shingle-classes")
        # Bitmaps and parts make up most of a description. Those of one document of each class are shuffled once,
        # and stored in columns of their own, so that later steps read and shuffle only what they need.
        bands = filled.join(classes.select(F.col("id").alias("doc_id")), "doc_id").select(
            F.col("doc_id").alias("id"), "n_shingles", F.explode("bands").alias("described")
        )
        bands = keep(bands.select("id", "n_shingles", "described.*"), "shingle-bands")

    # Bitmaps stay behind until it is known which few members need them.
    parts = bands.select("id", "band", F.explode("parts").alias("part"))
    tiles = parts.groupBy("part").agg(
        F.first("band").alias("of"), F.count("*").alias("members"), F.min("id").alias("first"), F.max("id").alias("last"),
        F.bit_xor(F.xxhash64("id")).alias("set_of"),
    )
    # Similar sets agree on many parts. Tiles with the same members would find the same pairs, so one of them is enough.
    tiles = tiles.where("members > 1").groupBy("of", "members", "first", "last", "set_of").agg(F.min("part").alias("part")).drop("set_of")
    tiles = keep(tiles.withColumn("load", F.sum(F.col("members") * F.col("members")).over(Window.partitionBy("first"))), "tiles")
    # A tile of two is its own pair; only larger ones need their members listed.
    members = keep(parts.join(tiles.where("members > 2"), "part"), "tile-members")

    stars = (
        tiles.select(F.col("first").alias("a"), F.col("last").alias("b"), "of")
        .unionByName(members.select(F.col("first").alias("a"), F.col("id").alias("b"), "of"))
        .unionByName(members.select(F.col("id").alias("a"), F.col("last").alias("b"), "of"))
    )
    stars = stars.where("a <> b").distinct()
    for side in ("a", "b"):
        bitmaps = bands.select(F.col("id").alias(side), F.col("band").alias("of"), F.struct("n_shingles", "bits").alias(f"of_{side}"))
        stars = stars.join(bitmaps, [side, "of"])
    bound = float(least) - 1e-9
    possible = stars.where(_may_link(bound)("of_a.n_shingles", "of_a.bits", "of_b.n_shingles", "of_b.bits"))
    links = keep(_linked(possible.select("a", "b"), docs, size, least, keep), "star-links")
    near = components(links)

    grouped = members.join(near.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = grouped.groupBy("part").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    blocks = F.ceil(F.col("members") / TILE_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("id"), blocks).cast("int")
    packs = members.count() // TILE_ROWS + 1
    # Two sets that agree on many parts meet in many tiles, which mostly have the same first member. Compared
    # together, these tiles name the pair once.
    share = F.xxhash64("first", F.pmod("part", F.ceil(F.col("load") / PACK_PAIRS)))
    pack = F.when(F.col("members") > LARGE_TILE, F.col("part")).when(F.col("load") > PACK_PAIRS, share).otherwise(F.pmod(share, F.lit(packs)))
    tiled = (
        grouped.join(split.select("part"), "part")
        .join(bands.select("id", "band", "n_shingles", "bits"), ["id", "band"])
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            pack.alias("pack"), "part", "id", "n_shingles", "bits", "component",
            F.least("mine", "other").alias("row"), F.greatest("mine", "other").alias("column"),
            (F.col("mine") <= F.col("other")).alias("left"), (F.col("mine") >= F.col("other")).alias("right"),
        )
    )
    rest = tiled.groupBy("pack", "row", "column").applyInPandas(_within_bound(bound), "a long, b long")
    more = _linked(rest, docs, size, least, keep)
    near = components(links.unionByName(more))

    named = classes.join(near.withColumnRenamed("node", "id"), "id", "left").select("set_key", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return sets.select("doc_id", "set_key", "n_shingles").join(named, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, size: int = 5, similarity: str = "0.8") -> DataFrame:
    """The rows of ``docs`` without those that have a near copy with a lesser ``doc_id``, all columns kept.

    Groups are those of ``jaccard_groups``. Rows without an id stay.
    """
    groups = jaccard_groups(docs.where("doc_id is not null"), size, similarity)
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of ``documents`` that share at least 90 % of their distinct three-word shingles."""
    return jaccard_groups(spark.read.parquet(f"{tables}/documents.parquet"), size=3, similarity="0.9")
