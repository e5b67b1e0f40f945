"""Exact join of documents whose sets of word shingles are similar (Jaccard).

1. Documents with equal sets become one class, so copies are compared once.
2. Each class is filed under its rarest shingles.  Two sets of similarity ``t``
   share at least ``ceil(t * n)`` shingles, so, in an order that all sets share,
   they meet in the first ``n - ceil(t * n) + 1`` of each.  With the rarest first,
   an unrelated document meets no other at all.
3. Each class is checked against the smallest id that it most often meets.  This
   links large groups of near copies as stars, not as all pairs.
4. Classes that still meet a class of another component are compared in tiles:
   neighbouring size bands of one shingle, in blocks of bounded size.  Bitmaps of
   hashed shingles bound the overlap from above; only pairs that could reach the
   threshold go on to the exact intersection of sorted arrays.

No link between different components is lost in step 4, so the components are
exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import blocks as B
from tessera.llm.components import components
from tessera.llm.memory import releasing
from tessera.llm.words import mix, window_hashes, window_starts, words_of
from tessera.session import materialize

#: Classes of one shingle that a tile takes from each side.
TILE_ROWS = 4096
#: Smallest keys that a class carries into its tiles, to tell where a pair has met before.
LEAST_KEYS = 4


class ShingleSets:
    """Distinct word shingles of a batch of texts, ascending within each text."""

    def __init__(self, texts: pa.Array, size: int):
        words = words_of(texts)
        hashes, first, counts = words.hashes(lower=True), words.first, words.counts
        fits = window_starts(first, size)
        doc, found = [words.doc_of_word()[: len(fits)][fits]], [window_hashes(hashes, size)[fits]]
        for k in range(1, size):  # a shorter text is one shingle
            short = np.flatnonzero(counts == k)
            if len(short):
                doc.append(short)
                found.append(mix(window_hashes(hashes, k)[first[short]] + np.uint64(k)))
        doc, found = np.concatenate(doc), np.concatenate(found)
        order = np.lexsort((found, doc))
        doc, found = doc[order], found[order]
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
        self.doc, self.hash = doc[new], found[new]
        self.n = np.bincount(self.doc, minlength=len(counts))
        self.first = np.concatenate([[0], np.cumsum(self.n)])

    def fingerprints(self) -> np.ndarray:
        """A hash of each whole set."""
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.hash), dtype=np.uint64)])
        return mix(total[self.first[1:]] - total[self.first[:-1]] + self.n.astype(np.uint64))

    def of(self, i: int) -> np.ndarray:
        return self.hash[self.first[i] : self.first[i + 1]]


class _Block:
    """A block's shingle sets, its classes of equal sets and their rarest shared shingles."""

    def __init__(self, table: pa.Table, size: int, key_bits: int = 64):
        self.mask = np.uint64(~((1 << (64 - key_bits)) - 1) % (1 << 64))
        self.sets, self.ids = ShingleSets(table["text"], size), table["id"].to_numpy()
        self.filled = np.flatnonzero(self.sets.n)
        print_ = self.sets.fingerprints()[self.filled]
        order = np.lexsort((self.ids[self.filled], print_))
        self.rows, ordered = self.filled[order], print_[order]
        new = np.ones(len(ordered), dtype=bool)
        new[1:] = ordered[1:] != ordered[:-1]
        self.starts, self.prints = np.flatnonzero(new), ordered[new]

    def set_keys(self):
        """Distinct sets of the block and the smallest id that has each."""
        return self.prints, self.ids[self.rows[self.starts]]

    def keep_classes(self, least: np.ndarray) -> None:
        """Learn each set's smallest id overall; the row that has it stands for the class."""
        self.least = self.ids.copy()
        self.least[self.rows] = np.repeat(least, np.diff(np.append(self.starts, len(self.rows))))
        leader = self.rows[self.starts]
        chosen = np.zeros(len(self.ids), dtype=bool)
        chosen[leader[self.ids[leader] == least]] = True
        at = np.flatnonzero(chosen[self.sets.doc])
        self.doc, self.hash = self.sets.doc[at], self.sets.hash[at]

    def shingle_keys(self):
        """Distinct shingles of the block's classes and in how many classes each is."""
        keys = self.hash & self.mask
        order, starts, counts = B.grouped(keys)
        return keys[order][starts], counts.astype(np.uint32)

    def filed(self, frequency: np.ndarray, percent: int) -> pa.Table:
        """All documents; those that stand for a class with the shingles under which it may meet a similar one."""
        order, _, counts = B.grouped(self.hash & self.mask)
        often = np.empty(len(order), dtype=np.uint32)
        often[order] = np.repeat(frequency, counts)
        order = np.lexsort((self.hash, often, self.doc))
        doc, n = self.doc[order], self.sets.n
        first = np.searchsorted(doc, np.arange(len(n)))
        rank = np.arange(len(doc)) - first[doc]
        kept = (rank <= n[doc] - -(-percent * n[doc] // 100)) & (often[order] > 1)
        doc, keys = doc[kept], self.hash[order][kept]
        some = np.bincount(doc, minlength=len(n))
        offsets = pa.array(np.concatenate([[0], np.cumsum(some)]), pa.int32())
        sets = [self.sets.of(i) if k else None for i, k in enumerate(some)]
        return pa.table(
            [
                pa.array(self.ids),
                pa.array(self.least),
                pa.array(n, pa.int32()),
                pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64))),
                pa.array([None if x is None else bitmap(x) for x in sets], pa.binary()),
                pa.array([None if x is None else B.pack(np.diff(x, prepend=np.uint64(0))) for x in sets], pa.binary()),
            ],
            names=["id", "class", "n", "keys", "bits", "hashes"],
        )


def bitmap(hashes: np.ndarray) -> bytes:
    """Hashed set of shingles with two to four bits for each, a power of two in all."""
    width = max(64, 1 << (2 * len(hashes) - 1).bit_length())
    bits = np.zeros(width, dtype=bool)
    bits[(hashes % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _folded(bits: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, all folded to the width of the smallest."""
    width = min(map(len, bits))
    return np.stack([np.bitwise_or.reduce(np.frombuffer(x, np.uint64).reshape(-1, width // 8)) for x in bits])


def possible_pairs(tile: np.ndarray, n: np.ndarray, component: np.ndarray, bits: np.ndarray, side: np.ndarray, percent: int, key=None, least=None):
    """Pairs (i, j) of a tile whose bitmaps do not rule the threshold out, of different components.

    Rows are ordered by ``tile``.  In a tile, rows of ``side`` 0 meet those of
    side 1, and rows of side 2 meet all.  ``least`` holds each row's smallest keys:
    a pair that shares one of them below the tile's own ``key`` is left to that one.
    """
    found, rows, lag = [np.zeros((2, 0), np.int64)], np.arange(len(tile)), 0
    while True:  # each row with the next one, then with the one after that, ...
        lag += 1
        rows = rows[rows + lag < len(tile)]
        rows = rows[tile[rows] == tile[rows + lag]]
        if not len(rows):
            return np.concatenate(found, axis=1)
        x, y = rows, rows + lag
        fits = (component[x] != component[y]) & (100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y]))
        fits &= (side[x] != side[y]) | (side[x] == 2)
        x, y = x[fits], y[fits]
        both = bits[x] & bits[y]
        only_x = np.bitwise_count(bits[x] ^ both).sum(axis=1, dtype=np.int64)
        only_y = np.bitwise_count(bits[y] ^ both).sum(axis=1, dtype=np.int64)
        most = np.minimum(n[x] - only_x, n[y] - only_y)
        ok = 100 * most >= percent * (n[x] + n[y] - most)
        x, y = x[ok], y[ok]
        if least is not None:
            met = np.zeros(len(x), dtype=bool)
            for i in range(least.shape[1]):
                mine = least[x, i]
                met |= (mine < key[x]) & (mine[:, None] == least[y]).any(axis=1)
            x, y = x[~met], y[~met]
        found.append(np.stack([x, y]))


def _compare_tiles(percent: int):
    """Task that compares the rows of each tile; the rows arrive ordered by band and tile."""

    def pairs(table: pa.Table):
        at = table["at"].to_numpy()
        for band in np.unique(at):  # one width of bitmaps for each band
            part = table.slice(lo := int(np.searchsorted(at, band)), int(np.searchsorted(at, band, side="right")) - lo)
            ids, n = part["id"].to_numpy(), part["n"].to_numpy().astype(np.int64)
            i, j = possible_pairs(part["tile"].to_numpy(), n, part["component"].to_numpy(), _folded(part["bits"].to_pylist()), part["side"].to_numpy(), percent, part["key"].to_numpy(), np.array(part["least"].to_pylist()))
            found = np.unique(np.stack([np.maximum(ids[i], ids[j]), np.minimum(ids[i], ids[j])]), axis=1)
            yield pa.record_batch({"a": found[0], "b": found[1]})

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            tile = table["tile"].to_numpy()
            whole = int(np.append(np.flatnonzero(tile[1:] != tile[:-1]) + 1, 0).max()) if len(tile) else 0
            yield from pairs(table.slice(0, whole))
            held = table.slice(whole)
        if held is not None:
            yield from pairs(held)

    return compare


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the threshold, by exact intersection of sorted arrays."""

    def check(batches):
        for batch in batches:
            ok = []
            for one, two in zip(batch["one"].to_pylist(), batch["two"].to_pylist(), strict=True):
                one, two = (np.cumsum(B.unpack(x, np.uint64), dtype=np.uint64) for x in (one, two))
                both = len(np.intersect1d(one, two, assume_unique=True))
                ok.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("one")), "a")
    joined = joined.join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("two")), "b")
    return joined.select("a", "b", "one", "two").mapInArrow(check, "a long, b long")


def _tiles(met: DataFrame) -> DataFrame:
    """Rows (key, id, n, band, component, bits, rows) dealt to the tiles in which they are compared.

    A shingle's rows of one band are split into chunks of about ``TILE_ROWS``;
    chunk i of a band meets chunk j >= i of its band and every chunk of the next.
    """
    met = met.withColumn("chunks", F.ceil(F.col("rows") / TILE_ROWS).cast("int"))
    met = met.withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("chunks") - 1)
    low, high = F.least("other", "chunk"), F.greatest("other", "chunk")
    own = met.select("*", F.explode(others).alias("other")).select(
        "*", F.col("band").alias("at"), low.alias("x"), high.alias("y"), F.lit(0).alias("next"),
        F.when(low == high, 2).otherwise((F.col("chunk") == high).cast("int")).alias("side"),
    )
    lower = met.select("*", F.explode(others).alias("other")).select("*", F.col("band").alias("at"), F.col("chunk").alias("x"), F.col("other").alias("y"), F.lit(1).alias("next"), F.lit(0).alias("side"))
    upper = met.select("*", F.explode(others).alias("other")).select("*", (F.col("band") - 1).alias("at"), F.col("other").alias("x"), F.col("chunk").alias("y"), F.lit(1).alias("next"), F.lit(1).alias("side"))
    dealt = own.unionByName(lower).unionByName(upper).withColumn("tile", F.xxhash64("key", "at", "next", "x", "y"))
    return dealt.select("at", "tile", "id", "n", "component", "bits", "side", "key", "least").repartition("tile").sortWithinPartitions("at", "tile")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75, block_bytes: int = 8 << 20) -> DataFrame:
    """(id, n_shingles, component): each document's number of shingles and the smallest id that links lead to.

    A document's set holds its distinct runs of ``size`` words, with A to Z in lower
    case; a shorter text is one shingle.  Two documents are linked when
    ``100 * intersection >= percent * union``.  Texts without words, and null
    texts, have no shingles and no links.  Rows of equal id are one document; a
    null id counts as the largest, and comes back as null.
    """
    blocks, n = B.in_blocks(docs.select(id_col, text_col), id_col, text_col, block_bytes)
    by_block = blocks.groupBy("block")

    # Frequencies only order the shingles, so keys may be as short as keeps them mostly apart.
    key_bits = min(64, 28 + n.bit_length())

    @releasing
    def ask_sets(key, table):
        return B.request_rows(key[0].as_py(), *_Block(table, size).set_keys(), n)

    @releasing
    def ask_shingles(key, table, least):
        block = _Block(table, size, key_bits)
        block.keep_classes(B.answers(least, np.int64))
        return B.request_rows(key[0].as_py(), *block.shingle_keys(), n)

    @releasing
    def file_classes(key, table, told):
        block = _Block(table, size, key_bits)
        steps = told["step"].to_numpy()
        block.keep_classes(B.answers(told.filter(pa.array(steps == 1)), np.int64))
        return block.filed(B.answers(told.filter(pa.array(steps == 2)), np.uint32), percent)

    least = B.combine(by_block.applyInArrow(ask_sets, B.REQUEST), n, np.int64, np.minimum.reduceat)
    counts = B.combine(by_block.cogroup(least.groupBy("block")).applyInArrow(ask_shingles, B.REQUEST), n, np.uint32, np.add.reduceat)
    told = least.withColumn("step", F.lit(1)).unionByName(counts.withColumn("step", F.lit(2)))
    rows = materialize(by_block.cogroup(told.groupBy("block")).applyInArrow(file_classes, "id long, class long, n int, keys array<long>, bits binary, hashes binary"))
    filed = rows.where("size(keys) > 0")

    # Bands of one size ratio: similar sets lie in the same or in neighbouring bands.
    band = F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent) + 1e-9).cast("int")
    keyed = filed.select("id", "n", band.alias("band"), F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key", "band").agg(F.min("id").alias("hub"))
    hubs = hubs.select("key", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1)).alias("band"), "hub").groupBy("key", "band").agg(F.min("hub").alias("hub"))
    votes = keyed.join(hubs, ["key", "band"]).where("hub < id").groupBy("id", "hub").count()
    stars = votes.groupBy("id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub")).select(F.col("id").alias("a"), F.col("hub").alias("b"))
    links = materialize(verified(stars, filed, percent))
    linked = materialize(components(links))

    placed = keyed.join(linked, "id", "left").select("key", "id", "n", "band", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    crowd = placed.groupBy("key", "band").agg(F.count("*").alias("in_band"))
    crowd = crowd.groupBy("key").agg(F.max("in_band").alias("rows"))
    met = placed.join(mixed.join(crowd, "key"), "key")
    own = F.array_sort(F.collect_set("key"))
    least = met.groupBy("id").agg(F.transform(F.sequence(F.lit(0), F.lit(LEAST_KEYS - 1)), lambda i: F.coalesce(F.get(own, i), F.element_at(own, -1))).alias("least"))
    met = met.join(filed.select("id", "bits").join(least, "id"), "id")
    tiles = _tiles(met).mapInArrow(_compare_tiles(percent), "a long, b long")
    more = verified(tiles.distinct(), filed, percent)
    joined = components(links.unionByName(more))

    out = rows.join(joined.withColumnRenamed("id", "class"), "class", "left")
    real = lambda c: F.nullif(c, F.lit(int(B.NO_ID)))
    return out.select(real(F.col("id")).alias("id"), F.col("n").cast("long").alias("n_shingles"), real(F.coalesce("component", "class")).alias("component"))
