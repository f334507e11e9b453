"""Exact Jaccard join of documents on their word n-grams, and the groups it links.

Documents with equal sets of n-grams form one class; only classes are compared.

1. N-grams are put in one order, those in few documents first. Two sets that are
   similar enough must share one of the first n-grams of each (the smaller the
   allowed difference, the fewer), so classes meet in tiles of such an n-gram.
2. A tile holds one band of set sizes and the next: similar sets are never
   further apart. Every class is first compared with one other, the hub of its
   tiles: the one with the fewest n-grams of its own, from which the others were
   probably copied. Classes that hubs connect need no comparison with each other.
   All other pairs of a tile follow.
3. Each class has a bitmap of its hashed n-grams. A bit that only one set has
   stands for at least one n-gram that the other lacks, which bounds the overlap
   from above. Pairs that pass are settled by intersecting the sorted sets.

No pair that reaches the similarity is lost, whatever the size of a group.
N-grams are compared by 64-bit hashes.

Edge cases: a text without words, or null, has an empty set and links with
nothing; a text of fewer words than an n-gram is a single one. Repeated rows and
copies fall into one class. Other columns are ignored. An empty table gives an
empty result.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import checkpoint, read_documents
from .hashing import mix, shingles, text_bytes, word_hashes

# Hashed n-grams are counted in so many buckets to tell frequent ones from rare ones.
BUCKETS = 2 ** 16
# Classes of a tile that are compared with each other in one go, at most about twice as many.
BLOCK = 2000


def shingle_set(text: str | None, size: int) -> np.ndarray:
    return shingles(word_hashes(text_bytes(text)), size)


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """Two to four bits for each n-gram, as bytes of a power of two."""
    bits = np.zeros(max(64, 1 << int(2 * len(hashes)).bit_length()), bool)
    bits[hashes & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little")


def fold(bits: np.ndarray, size: int) -> np.ndarray:
    """The bitmap that fewer bytes would have given."""
    return np.bitwise_or.reduce(bits.reshape(-1, size), axis=0)


def least_overlap(a, b, percent: int):
    """The overlap that sets of these sizes need: 100 o >= percent (a + b - o)."""
    return -(-percent * (a + b) // (100 + percent))


def most_overlap(size: int, bits: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Upper bounds for the overlap of one set with several, from bitmaps of equal length."""
    mine, theirs = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (bits & ~others, others & ~bits))
    return np.minimum(size - mine, sizes - theirs)


def bucket_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many n-grams of all documents fall into each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(shingle_set(text, size) % np.uint64(BUCKETS), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: its class, the size of its set, the bitmap and the first n-grams in the common order."""
    counts = docs.sparkSession.sparkContext.broadcast(bucket_counts(docs, size))

    def profile(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                hashes = shingle_set(text, size)
                order = np.lexsort((hashes, counts.value[hashes % np.uint64(BUCKETS)]))
                first = hashes[order[:len(hashes) - -(-percent * len(hashes) // 100) + 1]]
                # A sum doesn't depend on the order, so equal sets have equal classes.
                kind = int(mix(hashes).sum(dtype=np.uint64).astype(np.int64))
                rows.append((kind, len(hashes), bitmap(hashes).tobytes(), first.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([r[i] for r in rows], kind) for i, kind in
                                    enumerate([pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())])]],
                ["doc_id", "class", "n_shingles", "bits", "first"])

    return docs.select("doc_id", "text").mapInArrow(
        profile, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, class long, n_shingles long, "
                 "bits binary, first array<long>")


def packed_texts(docs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """``class`` and the compressed text of one of its documents, for each of ``classes`` (``class, doc_id``)."""
    def compress(batches):
        for batch in batches:
            rows = [(kind, zlib.compress(text.encode("utf-8", "replace"), 1))
                    for kind, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.binary())], ["class", "packed"])

    return (classes.join(docs.select("doc_id", "text").dropna(), "doc_id").select("class", "text")
            .mapInArrow(compress, "class long, packed binary"))


def compare_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Pairs of a tile that aren't known to be connected and whose bitmaps allow the similarity."""
    kinds, sizes, labels, parts = (tile[c].to_numpy() for c in ("class", "n_shingles", "label", "part"))
    raw = [np.frombuffer(b, np.uint8) for b in tile["bits"].to_pylist()]
    width = min(map(len, raw), default=8)
    bits = np.stack([fold(b, width) for b in raw]).view(np.uint64)
    one_part = len(np.unique(parts)) == 1
    found: list[np.ndarray] = []
    for i in range(len(kinds)):
        rest = np.flatnonzero((labels != labels[i]) & (kinds > kinds[i]) & (one_part | (parts != parts[i]))
                              & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
        if len(rest):
            enough = most_overlap(sizes[i], bits[i], sizes[rest], bits[rest]) >= least_overlap(sizes[i], sizes[rest], percent)
            found.append(np.stack([np.full(enough.sum(), kinds[i]), kinds[rest[enough]]]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.table({"a": a, "b": b})


def similar_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the pairs of classes ``a, b`` whose sets reach the similarity."""
    def intersect(batches):
        for batch in batches:
            a, b, kept, last, mine = batch.column("a"), batch.column("b"), [], None, None
            for key, left, right in zip(a.to_pylist(), batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                if key != last:
                    last, mine = key, shingle_set(zlib.decompress(left).decode(), size)
                other = shingle_set(zlib.decompress(right).decode(), size)
                common = len(np.intersect1d(mine, other, assume_unique=True))
                kept.append(100 * common >= percent * (len(mine) + len(other) - common))
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return (pairs.join(texts.select(F.col("class").alias("b"), F.col("packed").alias("right")), "b")
            .join(texts.select(F.col("class").alias("a"), F.col("packed").alias("left")), "a")
            .select("a", "b", "left", "right").mapInArrow(intersect, "a long, b long"))


def possible_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs whose bitmaps allow the similarity."""
    def bound(batches):
        for batch in batches:
            kept = []
            for n, bits, m, others in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
                width = min(len(bits), len(others))
                x, y = (fold(np.frombuffer(v, np.uint8), width) for v in (bits, others))
                kept.append(bool(most_overlap(n, x, np.array([m]), y[None])[0] >= least_overlap(n, m, percent)))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    side = {c: classes.select(F.col("class").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}"))
            for c in "ab"}
    return (pairs.join(side["a"], "a").join(side["b"], "b").select("a", "b", "n_a", "bits_a", "n_b", "bits_b")
            .mapInArrow(bound, "a long, b long"))


def similar_classes(docs: DataFrame, known: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a, b`` between classes that connect all those that similar pairs connect."""
    classes = checkpoint(known.filter("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "bits", "first")]))
    # Slightly too wide, so that rounding never puts similar sizes two bands apart.
    width = float(np.log(100 / min(percent, 99))) * 1.0001
    shared = checkpoint(
        classes.select("class", "n_shingles", F.size("first").alias("n_first"), F.explode("first").alias("gram"))
        .withColumn("together", F.expr("count(*) OVER (PARTITION BY gram)")).filter("together > 1")
        # First n-grams that no other class has: few in the text that others were copied from.
        .withColumn("lone", F.expr("n_first - count(*) OVER (PARTITION BY class)")).drop("together", "n_first"))
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / width)
    tile = "OVER (PARTITION BY gram, band)"
    tiles = (shared.select("*", F.explode(F.array(band, band - 1)).alias("band"))
             .withColumn("hub", F.expr(f"min(struct(lone, class, n_shingles)) {tile}")))

    texts = checkpoint(packed_texts(
        docs, classes.select("class", "doc_id").join(shared.select("class").distinct(), "class"), size))
    # One comparison for each class: in a group of near copies, nearly all have the same hub.
    near = 100 * F.least("hub.n_shingles", "n_shingles") >= percent * F.greatest("hub.n_shingles", "n_shingles")
    first = tiles.filter(near & (F.col("hub.class") != F.col("class"))).groupBy(F.col("class").alias("b")).agg(
        F.min("hub")["class"].alias("a"))
    links = checkpoint(similar_pairs(possible_pairs(first, classes, percent), texts, size, percent))

    # Hubs may be linked through other hubs, so whole components count as connected.
    labels = connected_components(links).toDF("class", "label")
    # Classes that share one n-gram often share many: of tiles with the same classes, one is enough.
    rest = (tiles.select("gram", "band", "class").join(labels, "class", "left")
            .withColumn("label", F.coalesce("label", "class"))
            .withColumns({"differ": F.expr(f"min(label) {tile} < max(label) {tile}"),
                          "content": F.expr(f"struct(count(*) {tile}, bit_xor(class) {tile}, bit_xor(xxhash64(class)) {tile})")})
            .filter("differ").withColumn("chosen", F.expr("min(gram) OVER (PARTITION BY content, band, class)"))
            .filter("gram = chosen").withColumn("parts", F.ceil(F.col("content.col1") / BLOCK))
            .withColumn("part", F.pmod("class", "parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            .join(classes.select("class", "n_shingles", "bits"), "class"))
    more = (rest.select("gram", "band", "low", "high", "class", "label", "part", "n_shingles", "bits")
            .groupBy("gram", "band", "low", "high")
            .applyInArrow(lambda tile: compare_tile(tile, percent), "a long, b long").distinct())
    return links.union(similar_pairs(more, texts, size, percent))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id, text``) whose n-gram sets are similar, directly or through others.

    Returns ``doc_id``, ``n_shingles``, the size of its set of ``size``-word
    n-grams, and ``component_id``, the smallest ``doc_id`` of its group.
    """
    known = checkpoint(profiles(docs, size, percent))
    components = connected_components(similar_classes(docs, known, size, percent))
    grouped = (known.select("doc_id", "n_shingles", "class")
               .join(components.withColumnRenamed("node", "class"), "class", "left")
               .withColumn("component", F.coalesce("component", "class")))
    smallest = grouped.filter("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def jaccard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share 85 % of their four-word n-grams."""
    return near_duplicates(read_documents(spark, data_dir, "doc_id", "text"), size=4, percent=85)
