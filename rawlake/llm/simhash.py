"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Texts whose fingerprints differ in few bits are near copies. To find them
without comparing all pairs, a fingerprint is cut into segments on a ring. If
two fingerprints differ in at most t of their bits, then from some segment on
every chain of consecutive segments stays within its proportional share of t.
With 2t + 1 segments and more, the chain's first segments must be equal: these
are the shuffle key. Longer chains then prune what met under a key, before the
full bit distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlake.llm.batches import rows
from rawlake.llm.components import connected_components
from rawlake.llm.saved import saved

BITS = 64
SEED = 42
# Fingerprints compared in one place; a key with more is split into blocks, of
# which each pair meets in a task of its own.
BLOCK = 20_000
ROW_KEY = "near_copy_row"


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The majority bits of a text's shingle hashes; 0 for a text without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8",
                         len(words) - size + 1)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id column and its text's fingerprint as a signed long.

    Words are split at ASCII white space and lower-cased for A-Z only. A text
    with fewer words than a shingle counts as one shingle; null, empty and
    blank texts get fingerprint 0.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text, shingle) for text, in rows(batch, "text")),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))],
                                             ["id", "fingerprint"])

    return (source.mapInArrow(prints, f"id {id_type}, fingerprint long")
            .withColumnRenamed("id", id_col))


class Ring:
    """Segments of a fingerprint on a ring, for bit distances up to ``distance``.

    ``exact`` consecutive segments must be equal from the chain's start on.
    """

    def __init__(self, distance: int, exact: int = 2):
        self.distance, self.exact = distance, exact
        self.segments = distance * exact + 1
        edges = np.linspace(0, BITS, self.segments + 1).round().astype(int)
        masks = [((1 << int(high - low)) - 1) << int(low)
                 for low, high in zip(edges[:-1], edges[1:])]
        # chains[start][length - 1]: the bits of that chain.
        self.chains = np.array([[sum(masks[(start + step) % self.segments]
                                     for step in range(length + 1))
                                 for length in range(self.segments)]
                                for start in range(self.segments)], np.uint64)

    def key_masks(self) -> list[int]:
        """For each start, the bits that must be equal, as signed longs."""
        return [int(mask) for mask in self.chains[:, self.exact - 1].view(np.int64)]

    def linked(self, starts: np.ndarray, differing: np.ndarray) -> np.ndarray:
        """Places of the pairs whose chains stay within budget up to the whole ring."""
        left = np.arange(len(differing))
        for length in range(self.exact + 1, self.segments + 1):
            chain = self.chains[starts[left], length - 1]
            budget = length * self.distance // self.segments
            left = left[np.bitwise_count(differing[left] & chain) <= budget]
        return left


def _join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the groups of a[i] and b[i]; roots[x] is the smallest place of x's group."""
    while True:
        one, other = roots[a], roots[b]
        apart = one != other
        if not apart.any():
            return roots
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while True:
            above = roots[roots]
            if np.array_equal(above, roots):
                break
            roots = above


def links_within_keys(keys: np.ndarray, starts: np.ndarray, prints: np.ndarray,
                      ring: Ring) -> np.ndarray:
    """For rows sorted by key, the smallest place each is linked to within its key.

    Rows are compared with the 1st, 2nd, ... row behind them while the key
    lasts. Pairs already in one group are skipped, so dense groups cost
    comparisons but no memory, and n linked rows give n - 1 links.
    """
    roots, left, step = np.arange(len(keys)), np.arange(len(keys) - 1), 1
    while len(left):
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        open_pairs = left[roots[left] != roots[left + step]]
        hits = open_pairs[ring.linked(starts[open_pairs],
                                      prints[open_pairs] ^ prints[open_pairs + step])]
        if len(hits):
            roots = _join_roots(roots, hits, hits + step)
        step += 1
    return roots


def _links(keyed: DataFrame, ring: Ring) -> DataFrame:
    """Links (a, b) between ids whose fingerprints meet under a key."""

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                table = {name: batch.column(name).to_numpy(zero_copy_only=False)
                         for name in ("place", "key", "fingerprint", "id")}
                held = table if held is None else {
                    name: np.concatenate([held[name], table[name]]) for name in table}
            if held is None or not len(held["key"]):
                continue
            # A key's rows may go on in the next batch: keep the last key's.
            place, key = held["place"], held["key"]
            changed = np.r_[True, (place[1:] != place[:-1]) | (key[1:] != key[:-1])]
            end = len(key) if batch is None else np.flatnonzero(changed)[-1]
            if end:
                roots = links_within_keys(np.cumsum(changed)[:end], place[:end] % ring.segments,
                                          held["fingerprint"][:end].view(np.uint64), ring)
                moved = np.flatnonzero(roots != np.arange(end))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held["id"][moved]), pa.array(held["id"][roots[moved]])], ["a", "b"])
            held = {name: column[end:] for name, column in held.items()}

    return keyed.mapInArrow(link, "a long, b long")


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all ids with fingerprints at most ``distance`` bits apart.

    ``prints`` has id (long) and distinct fingerprints. Not every close pair is
    returned: groups that meet under a key are returned as a tree.
    """
    ring = Ring(distance)
    starts = F.explode(F.array(*(
        F.struct(F.lit(start).alias("place"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
        for start, mask in enumerate(ring.key_masks())))).alias("s")
    keyed = prints.select("id", "fingerprint", starts).select("id", "fingerprint", "s.*")
    crowded = saved(keyed.groupBy("place", "key").count().where(F.col("count") > BLOCK), "crowded")

    # Blocks of a crowded key: each row meets every block, its own included.
    blocks = F.ceil(F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    keyed = (keyed.join(crowded, ["place", "key"], "left")
             .withColumn("block", F.explode(F.when(F.col("count").isNull(), F.array(F.lit(0).cast("long")))
                                            .otherwise(pairs)))
             .withColumn("place", F.col("block") * ring.segments + F.col("place")))
    return _links(keyed.select("place", "key", "fingerprint", "id").repartition("place", "key")
                  .sortWithinPartitions("place", "key"), ring)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id column, fingerprint (long) and component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; component_id is the smallest id reachable over links. Ids are
    integers; a row without one gets a null component unless its text has
    copies. Texts without words share fingerprint 0 and are linked like any
    others. An empty table gives no rows. Exact copies are grouped before
    anything is compared, so their number does not matter.
    """
    prints = saved(simhash_fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    texts = saved(prints.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("id")), "texts")
    found = connected_components(fingerprint_links(texts.where("id IS NOT NULL"), distance))
    classes = (texts.join(found.withColumnRenamed("node", "id"), "id", "left")
               .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the class of near copies it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def keep_first_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` without near copies: of each class, one row with the smallest doc_id stays.

    Rows without a doc_id stay unless they are copies; those with one go first.
    Rows that share a doc_id are judged each by its own text.
    """
    # The key must be the same whenever it is read, so it is written.
    keyed = saved(docs.select("*", F.monotonically_increasing_id().alias(ROW_KEY)), "keyed-rows")
    classes = near_duplicates(keyed, shingle, distance, id_col=ROW_KEY)
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", ROW_KEY))
    kept = (keyed.select(ROW_KEY, "doc_id").join(classes, ROW_KEY).groupBy("component_id")
            .agg(first.alias("first")).select(f"first.{ROW_KEY}"))
    return keyed.join(kept, ROW_KEY, "left_semi").drop(ROW_KEY)
