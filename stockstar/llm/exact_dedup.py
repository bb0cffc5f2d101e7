"""Exact duplicates by deterministic block naming.

A text, without its white space, is cut into blocks of a fixed number of bytes. Equal
blocks get the same integer name. Then adjacent names are paired and equal pairs get a new
name, again and again, until one name is left for each document: two documents share it
exactly when their texts are equal. Only DataFrame operations are used.

The content of a block is shuffled once, for naming, after each task has merged the copies
that it holds. Documents look their names up by a 64-bit fingerprint of the block. Should two
different blocks share a fingerprint, the names of these blocks are looked up by content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockstar.llm.common import SPACES, stored, text_of

BLOCK_BYTES = 16384


def _blocks(content: Column, block_bytes: int) -> Column:
    """The content's blocks in order; an empty content is one empty block."""
    last = F.floor((F.greatest(F.octet_length(content), F.lit(1)) - 1) / block_bytes).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(content, i * block_bytes + 1, F.lit(block_bytes)))


def _named(values: DataFrame) -> DataFrame:
    """The distinct rows of ``values`` with how often each occurs and an integer name, given
    in sorted order within each partition. Stored, so that a name never changes."""
    keys = values.columns
    found = values.groupBy(*keys).agg(F.count("*").alias("uses")).sortWithinPartitions(*keys)
    return found.withColumn("name", F.monotonically_increasing_id())


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES, fingerprint=F.xxhash64) -> DataFrame:
    """Group documents whose texts are equal once spaces, tabs and line breaks are deleted.

    Returns one row for each row of ``docs``: the id, keep_id (id of the row that stays),
    group_size, kept, text_sha256 of the text without white space and n_chars of the whole text. The row with the most
    characters stays, then the one with the smallest id; a NULL id comes last. Of rows that
    repeat both id and text, one stays. A NULL text counts as empty, and empty texts are equal
    to each other. An empty table gives an empty result. Other columns are ignored.
    """
    squeezed = F.regexp_replace(text_of(text_col), SPACES, "")
    texts = docs.select(F.col(id_col).alias("id"), F.length(text_of(text_col)).alias("n_chars"), squeezed.alias("squeezed"))
    content = texts.withColumn("content", F.col("squeezed").cast("binary"))
    blocks = content.withColumn("blocks", _blocks(F.col("content"), block_bytes))

    heads = stored(
        blocks.select(
            F.monotonically_increasing_id().alias("row"),
            "id",
            "n_chars",
            F.sha2("content", 256).alias("text_sha256"),
            F.transform("blocks", lambda b: fingerprint(b)).alias("prints"),
        ),
        "text-heads",
    )
    names = stored(_named(blocks.select(F.explode("blocks").alias("block"))).select(fingerprint(F.col("block")).alias("print"), "uses", "name"), "block-names")
    placed = heads.select("row", F.posexplode("prints").alias("at", "print"))
    shared = names.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print")
    shared = stored(shared, "shared-prints")
    if shared.isEmpty():
        parts = placed.join(names, "print").select("row", "at", "uses", "name")
    else:
        parts = _names_by_content(docs, heads, names, shared, placed, text_col, id_col, block_bytes, fingerprint)

    # A document with a block that no other place holds is alone; the others are named on.
    parts = stored(parts, "block-places")
    open_rows = parts.groupBy("row").agg(F.min("uses").alias("uses"), F.max("at").alias("last"), F.max("name").alias("name"))
    open_rows = stored(open_rows, "document-names")
    done = [open_rows.where("last = 0 or uses = 1").select("row", F.when(F.col("uses") == 1, -1).otherwise(0).alias("level"), F.when(F.col("uses") == 1, F.col("row")).otherwise(F.col("name")).alias("name"))]
    parts = parts.join(open_rows.where("last > 0 and uses > 1").select("row"), "row").select("row", "at", "name")
    level = 0
    while not (parts := stored(parts, "names")).isEmpty():
        level += 1
        even = F.col("at") % 2 == 0
        pairs = parts.groupBy("row", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")
        )
        pairs = stored(pairs, "name-pairs")
        pair_names = stored(_named(pairs.select("left", "right")).drop("uses"), "pair-names")
        parts = stored(pairs.join(pair_names, ["left", "right"]).select("row", "at", "name"), "names")
        ends = parts.groupBy("row").agg(F.max("at").alias("last"), F.max("name").alias("name"))
        done.append(ends.where("last = 0").select("row", F.lit(level).alias("level"), "name"))
        parts = parts.join(ends.where("last > 0").select("row"), "row")

    identity = done[0]
    for more in done[1:]:
        identity = identity.unionByName(more)
    rows = stored(heads.drop("prints").join(identity, "row"), "identities")
    better = F.struct((-F.col("n_chars")).alias("n"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"), F.col("row").alias("row"))
    groups = stored(rows.where("level >= 0").groupBy("level", "name").agg(F.count("*").alias("group_size"), F.min(better).alias("best")), "text-groups")
    in_groups = rows.where("level >= 0").join(groups, ["level", "name"]).select("id", "best.id", "group_size", F.col("best.row") == F.col("row"), "text_sha256", "n_chars")
    alone = rows.where("level < 0").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long"), F.lit(True), "text_sha256", "n_chars")
    return in_groups.union(alone).toDF(id_col, "keep_id", "group_size", "kept", "text_sha256", "n_chars")


def kept_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns, with one row left of each group of equal texts (see ``exact_groups``)."""
    groups = stored(exact_groups(docs, id_col, text_col), "exact-groups").withColumnRenamed(id_col, "_group_id")
    ids = stored(groups.groupBy("_group_id").agg(F.count("*").alias("rows"), F.bool_or("kept").alias("some_kept")), "exact-ids")
    same_id = F.col(id_col).eqNullSafe(F.col("_group_id"))
    out = docs.join(ids.where("rows > 1 or not some_kept"), same_id, "left_anti")
    repeated = stored(ids.where("rows > 1 and some_kept").select("_group_id"), "repeated-ids")
    if repeated.isEmpty():
        return out
    # Rows that share an id are told apart by their text.
    digest = F.sha2(F.regexp_replace(text_of(text_col), SPACES, "").cast("binary"), 256)
    rows = docs.join(repeated, same_id, "left_semi").withColumns({"_group_digest": digest, "_group_chars": F.length(text_of(text_col))})
    best = groups.where("kept").select("_group_id", F.col("text_sha256").alias("_kept_digest"), F.col("n_chars").alias("_kept_chars"))
    rows = rows.join(best, same_id & (F.col("_group_digest") == F.col("_kept_digest")) & (F.col("_group_chars") == F.col("_kept_chars")), "left_semi")
    return out.unionByName(rows.dropDuplicates([id_col, "_group_digest"]).drop("_group_digest", "_group_chars"))


def _names_by_content(docs, heads, names, shared, placed, text_col, id_col, block_bytes, fingerprint) -> DataFrame:
    """Places with their names where some fingerprints stand for several blocks. The texts
    that hold such a block are read again and these blocks are compared in full."""
    content = F.regexp_replace(text_of(text_col), SPACES, "").cast("binary")
    texts = docs.select(F.sha2(content, 256).alias("text_sha256"), content.alias("content"))
    blocks = texts.select("text_sha256", F.posexplode(_blocks(F.col("content"), block_bytes)).alias("at", "block")).withColumn("print", fingerprint(F.col("block")))
    blocks = stored(blocks.join(shared, "print", "left_semi").dropDuplicates(["text_sha256", "at"]), "shared-blocks")
    own = stored(_named(blocks.select("block")).drop("uses"), "shared-block-names")
    # These names are negative: they can't equal a name of the first round.
    exact = blocks.join(own, "block").select("text_sha256", "at", "print", (-2 - F.col("name")).alias("name"))
    rows = placed.join(shared, "print", "left_semi").join(heads.select("row", "text_sha256"), "row")
    rows = stored(rows.join(exact, ["text_sha256", "at", "print"]).select("row", "at", "name"), "shared-places")
    uses = rows.groupBy("name").agg(F.count("*").alias("uses"))
    plain = placed.join(shared, "print", "left_anti").join(names, "print").select("row", "at", "uses", "name")
    return plain.unionByName(rows.join(uses, "name"))
