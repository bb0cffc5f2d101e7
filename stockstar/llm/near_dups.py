"""Near duplicates: a join on the Jaccard similarity of word n-grams with adaptive multi-match
prefixes.

Every text becomes the set of its shingles (runs of words, as 64-bit hashes). All sets are sorted in
one global order, rare shingles first. Two sets that are similar enough must share one of
their first shingles, and must share k of them if these prefixes are k - 1 longer. A document
whose prefix has costly shingles, which many others have as well, takes a longer prefix
and must share more of it with a partner before the two sets are compared in full.

* How common a shingle is comes from a count table of fixed size over all documents. It only
  decides the order, so its errors cost time but never a link.
* Documents with the same set are one node from the start.
* Shingles in few prefixes pair up all their documents. For the others, every document is
  first compared with one central document. Only documents that this leaves in different
  components are then paired with the rest, so a large group of near copies costs about one
  comparison for each member.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstar.llm.common import stored
from stockstar.llm.components import components

SLOTS, BLOCK = 1 << 22, 1 << 14  # counters of the table, and how many travel together
SMALL_LIST = 24  # up to so many documents are paired with each other
MORE_MATCHES = 3  # a prefix asks for one shared shingle and at most so many more


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of a text; a shorter text is one shingle."""
    found = text.lower().split()  # of bytes, so only A-Z change and only ASCII spaces cut
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), len(found))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    mixed = hashes[: len(hashes) - words + 1].copy()
    for i in range(1, words):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - words + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _commonness(texts: DataFrame, words: int) -> np.ndarray:
    """For each slot of the count table, 0 or how many times over it exceeds what chance gives."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(counts, (shingles(text.as_py(), words) & np.uint64(SLOTS - 1)).astype(np.int64), 1)
        yield _packed(dict(enumerate(counts.reshape(-1, BLOCK))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(*map(pa.Array.to_pylist, batch.columns)):
                sums[block] = sums.get(block, 0) + np.frombuffer(zlib.decompress(packed), np.uint32).astype(np.uint64)
        yield _packed(sums)

    def _packed(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = [zlib.compress(v.astype(np.uint32).tobytes(), 1) for v in blocks.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), pa.array(values, pa.binary())], ["block", "counts"])

    kind = "block int, counts binary"
    counts = np.zeros((SLOTS // BLOCK, BLOCK))
    for block, packed in texts.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).collect():
        counts[block] = np.frombuffer(zlib.decompress(packed), np.uint32)
    counts = counts.ravel()
    usual = np.median(counts)
    beyond = counts - usual
    return np.where(beyond > 8 + 6 * np.sqrt(usual), np.log2(np.maximum(beyond, 1)), 0).astype(np.uint8)


def _sets(texts: DataFrame, words: int, percent: int, common) -> DataFrame:
    """Size, digest, prefix and the shared shingles asked for, of each text's set."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = common.value
        for batch in batches:
            sizes, digests, firsts, needs = [], [], [], []
            for text in batch.column("text"):
                items = shingles(text.as_py(), words)
                size, overlap = len(items), -(-percent * len(items) // 100)
                levels = level[(items & np.uint64(SLOTS - 1)).astype(np.int64)]
                order = np.argsort(levels, kind="stable")  # the items are sorted already
                least = size - overlap + 1 if size else 0
                need = min(1 + min(MORE_MATCHES, int(np.count_nonzero(levels[order[:least]]))), max(overlap, 1))
                sizes.append(size)
                digests.append(xxhash.xxh3_128_digest(items.tobytes()))
                first = order[: least + need - 1]
                # The level in the upper bits makes the order of the numbers the global order.
                firsts.append(((levels[first].astype(np.uint64) << np.uint64(57)) | (items[first] >> np.uint64(7))).view(np.int64))
                needs.append(need)
            ends = pa.array(np.cumsum([0, *map(len, firsts)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(firsts)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), lists, pa.array(needs, pa.int32())], ["id", "digest", "size", "prefix", "need"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(prefixes, f"id {kind}, digest binary, size long, prefix array<long>, need int")


def _enough(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes a and b with so many shared items are similar enough."""
    return shared * (100 + percent) >= (a + b) * percent


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough."""
    side = lambda name: nodes.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("prefix", "need", "digest", "size", "id")])
    shared = F.size(F.array_intersect("prefix_a", "prefix_b"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", shared).where(F.col("shared") >= F.least("need_a", "need_b"))
    # What one prefix has up to the end of the other, but doesn't share, the other set lacks.
    lacks = lambda x, y: F.size(F.filter(f"prefix_{x}", lambda item: item <= F.element_at(f"prefix_{y}", -1))) - F.col("shared")
    pairs = pairs.where(_enough(F.least(F.col("size_a") - lacks("a", "b"), F.col("size_b") - lacks("b", "a")), F.col("size_a"), F.col("size_b"), percent))
    pairs = stored(pairs.drop("shared", "prefix_a", "prefix_b", "need_a", "need_b"), "likely-pairs")

    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words) for t in batch.column("text")]
            digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([digests, lists], ["digest", "items"])

    wanted = stored(pairs.select(F.col("id_a").alias("wanted")).union(pairs.select("id_b")).distinct(), "likely-documents")
    sets = texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi").select("text").mapInArrow(items, "digest binary, items array<long>")
    sets = stored(sets, "likely-sets")
    full = pairs.join(sets.select(F.col("digest").alias("digest_a"), F.col("items").alias("items_a")), "digest_a")
    full = full.join(sets.select(F.col("digest").alias("digest_b"), F.col("items").alias("items_b")), "digest_b")
    alike = _enough(F.size(F.array_intersect("items_a", "items_b")), F.col("size_a"), F.col("size_b"), percent)
    return stored(full.where(alike).select("a", "b").distinct(), "near-links")


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by a Jaccard similarity of
    at least ``percent`` % between their sets of ``words``-word shingles.

    Words are cut at ASCII white space and A-Z are lower-cased. A text of fewer words is one
    shingle. Texts without words, NULL included, have no shingles and no links. Returns one row
    for each row of ``docs``: the id, n_shingles and component_id, the smallest id of the group.
    Repeated rows are in one group. Other columns are ignored.
    """
    groups = _grouped(docs, words, percent, id_col, text_col)
    return groups.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def _grouped(docs: DataFrame, words: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """What near_groups returns, as id, size and component_id, with the digest of each row's set and
    whether a row with this id and set stays when one of each group is kept."""
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    heads = stored(_sets(texts, words, percent, sc.broadcast(_commonness(texts, words))), "shingle-sets")
    same = heads.where("size > 0").groupBy("digest").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("prefix").alias("prefix"), F.first("need").alias("need"))
    nodes = stored(same.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    places = nodes.select("node", "size", F.posexplode("prefix").alias("at", "item"))
    central = F.min(F.struct("at", "node", "size"))
    lists = stored(places.groupBy("item").agg(F.count("*").alias("n"), central.alias("hub")).where("n > 1"), "shared-shingles")
    places = stored(places.join(lists, "item"), "shared-places")
    # The first shared shingle of two similar sets leaves enough items after it in both.
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    fits = _enough(F.least(x("size") - x("at"), y("size") - y("at")), x("size"), y("size"), percent)
    pair = [F.least(x("node"), y("node")).alias("a"), F.greatest(x("node"), y("node")).alias("b")]
    few = places.where(F.col("n") <= SMALL_LIST).drop("hub", "n")
    many = places.where(F.col("n") > SMALL_LIST)
    to_hub = many.where(F.col("node") != F.col("hub.node")).where(_enough(F.least(F.col("size") - F.col("at"), F.col("hub.size") - F.col("hub.at")), F.col("size"), F.col("hub.size"), percent))
    pairs = few.alias("x").join(few.alias("y"), (x("item") == y("item")) & (x("node") < y("node")) & fits).select(*pair)
    pairs = pairs.union(to_hub.select(F.least("node", "hub.node"), F.greatest("node", "hub.node"))).distinct()
    links = _verified(stored(pairs, "pairs"), nodes, texts, words, percent)
    roots = components(links)

    # Long lists: whoever isn't in a list's largest component yet is paired with the others.
    rooted = many.drop("hub", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = stored(rooted, "long-lists")
    parts = rooted.groupBy("item", "root").agg(F.count("*").alias("n")).groupBy("item").agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("parts"))
    parts = stored(parts.where("parts > 1").select("item", F.col("most.root").alias("main")), "split-lists")
    if not parts.isEmpty():
        split = stored(rooted.join(parts, "item"), "split-places")
        apart = (x("item") == y("item")) & (x("root") != y("root")) & fits
        rest = split.where("root != main").alias("x").join(split.alias("y"), apart).select(*pair).distinct()
        more = _verified(stored(rest, "pairs"), nodes, texts, words, percent)
        roots = components(links.union(more)) if not more.isEmpty() else roots

    named = stored(nodes.select("digest", "node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted-sets")
    # Different sets can have the same smallest id, so the first of a group is an id and a set.
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "digest")))
    firsts = stored(named.groupBy("root").agg(first.alias("first")), "components")
    is_first = F.col("digest") == F.col("first.digest")
    found = stored(named.join(firsts, "root").select("digest", F.col("first.id").alias("component_id"), is_first.alias("is_first")), "set-components")
    no_words = F.col("size") == 0
    own = F.when(no_words, F.col("id")).otherwise(F.col("component_id"))
    stays = no_words | (F.col("is_first") & (F.col("id") == F.col("component_id")))
    return heads.select("id", "digest", "size").join(found, "digest", "left").select("id", "size", own.alias("component_id"), "digest", stays.alias("stays"))


def _set_digest(words: int):
    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([xxhash.xxh3_128_digest(shingles(t.as_py(), words).tobytes()) for t in texts], pa.binary())

    return digest


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns, with one document left of each group (see ``near_groups``): the one with
    the smallest id. Rows that share an id but hold different texts are judged apart; those that
    share id and shingles are reduced to one. Documents without an id all stay."""
    groups = stored(_grouped(docs, words, percent, id_col, text_col).select(F.col("id").alias("_id"), F.col("digest").alias("_set"), "stays").where("_id is not null"), "near-groups")
    ids = stored(groups.groupBy("_id").agg(F.count("*").alias("rows"), F.bool_or("stays").alias("some_stay")).where("rows > 1 or not some_stay"), "near-ids")
    same_id = F.col(id_col) == F.col("_id")
    out = docs.join(ids, same_id, "left_anti")
    repeated = stored(ids.where("some_stay").select("_id"), "repeated-ids")
    if repeated.isEmpty():
        return out
    # Rows that share an id are told apart by their shingles.
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.join(repeated, same_id, "left_semi").withColumn("_digest", _set_digest(words)(text))
    rows = rows.join(groups.where("stays"), same_id & (F.col("_digest") == F.col("_set")), "left_semi")
    return out.unionByName(rows.dropDuplicates([id_col, "_digest"]).drop("_digest"))
