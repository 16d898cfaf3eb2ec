"""I-Match document fingerprints, from DataFrame operations alone.

A fingerprint rests on the terms of a text whose document frequency lies in a
chosen band: neither everyday words nor one-off noise.  That lexicon is split at
random into parts, finer and finer, and the sorted distinct terms of the text that fall
into a part are hashed together.  An edit changes only the parts that hold
the edited terms, so the share of equal parts tells how alike two texts are.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwright.session import read_table

#: Numbers of parts that the lexicon is split into, and how many parts of each are hashed.
SPLITS = (1, 4, 16, 64, 256, 1024)
PARTS = 16
_SEPARATORS = r"[^\p{L}\p{N}]+"


def term_hashes(text: Column) -> Column:
    """Hashes of a text's distinct lower-case terms."""
    terms = F.filter(F.array_distinct(F.split(F.lower(text), _SEPARATORS)), lambda t: t != "")
    return F.transform(terms, lambda t: F.xxhash64(t))


def lexicon(docs: DataFrame, least: float = 0.001, most: float = 0.2) -> DataFrame:
    """Hashes (``term``) of the terms that occur in a share of ``least`` to ``most`` of all distinct texts.

    Copies count once, or the terms of a text that much of the corpus repeats
    would all pass for everyday words.  Every text adds its distinct terms once, so there can be no more than
    their mean number divided by ``least``: the lexicon doesn't grow with the
    corpus and may be broadcast.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.sha2(text, 256).alias("digest"), text.alias("text"))
    texts = keyed.select("digest").distinct().count()
    counts = keyed.dropDuplicates(["digest"]).select(F.explode(term_hashes(F.col("text"))).alias("term")) \
        .groupBy("term").agg(F.count("*").alias("n"))
    return counts.where(F.col("n").between(least * texts, most * texts)).select("term")


def fingerprint(terms: Column, every: Column) -> Column:
    """Part hashes (0 for an empty part), split after split; a text without lexicon terms is known by all its terms."""
    def parts(m: int) -> Column:
        every_part = F.sequence(F.lit(0), F.lit(min(m, PARTS) - 1))
        # The terms of any hashed part are picked first, once, through an array of one element.
        picked = F.array(F.filter(terms, lambda t: F.pmod(t, F.lit(m)) < PARTS) if m > PARTS else terms)
        return F.flatten(F.transform(picked, lambda few: F.transform(
            every_part, lambda r: F.filter(few, lambda t: F.pmod(t, F.lit(m)) == r))))

    hashed = F.transform(F.concat(*map(parts, SPLITS)), lambda p: F.when(F.size(p) == 0, F.lit(0)).otherwise(F.hash(p)))
    return F.when(F.size(terms) == 0, F.array(F.hash(every))).otherwise(hashed)


def likeness(a: Column, b: Column, terms: Column) -> Column:
    """Share of equal parts (0 to 1) at the split that leaves about one of ``terms`` lexicon terms to a part."""
    start, split = 1, F.lit(None)
    for m in SPLITS:
        size = min(m, PARTS)
        here = F.arrays_zip(F.slice(a, start, size).alias("a"), F.slice(b, start, size).alias("b"))
        split = F.coalesce(split, F.when((terms <= m) | F.lit(m == SPLITS[-1]), here))
        start += size
    used = F.filter(split, lambda p: (p["a"] != 0) | (p["b"] != 0))
    equal = F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.size(used)
    return F.when((F.size(a) == 1) | (F.size(b) == 1), (a == b).cast("double")) \
        .when(F.size(used) == 0, F.lit(0.0)).otherwise(equal)


def in_lexicon(terms: DataFrame, buckets: int = 1 << 14) -> Callable[[Column], Column]:
    """A function that keeps those hashes of an array that occur in the lexicon ``terms``.

    The lexicon becomes a constant of the query: small buckets, found by the rest of a
    hash, so a lookup is exact and no term has to leave its document's row.
    """
    rest = lambda t: F.pmod(t, F.lit(buckets)).cast("int")
    listed = [[] for _ in range(buckets)]
    for row in terms.groupBy(rest(F.col("term")).alias("bucket")).agg(F.sort_array(F.collect_set("term")).alias("terms")).toLocalIterator():
        listed[row.bucket] = row.terms
    table = F.from_json(F.lit(json.dumps(listed)), "array<array<bigint>>")
    return lambda hashes: F.filter(hashes, lambda t: F.array_contains(F.get(table, rest(t)), t))


def neighbour_blocks(docs: DataFrame, per_block: int = 4096, max_cuts: int = 1024) -> Column:
    """Number of the block of neighbouring doc_ids that a document belongs to, rising with doc_id.

    Quantiles of the ids cut the corpus into parts of like size, whatever gaps the ids have;
    where ``max_cuts`` parts are too few, each is divided evenly by id.  Null ids come first.
    """
    n = docs.count()
    parts = min(max(n // per_block, 1), max_cuts)
    within = max(1, n // (parts * per_block))
    found = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(parts + 1)], 20 * max_cuts)).first()[0]
    cuts = sorted(set(found or [0]))
    edges = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    part = F.greatest(F.size(F.filter(edges, lambda cut: cut <= F.col("doc_id"))), F.lit(1))
    # Differences of doubles can't overflow, and rounding keeps their order.
    low = F.get(edges, part - 1).cast("double")
    high = F.coalesce(F.get(edges, part).cast("double"), low + 1)
    inside = F.floor((F.col("doc_id").cast("double") - low) / F.greatest(high - low, F.lit(1.0)) * within)
    inside = F.greatest(F.least(inside, F.lit(within - 1)), F.lit(0))
    return F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(part * within + inside).cast("bigint")


def with_followers(docs: DataFrame, per_block: int = 4096) -> DataFrame:
    """Spread documents over blocks of neighbouring doc_ids: columns doc_id, text, block, guest.

    The first document of each block also stands, as a guest, at the end of the block
    before (that of the first block at the end of the last), so that every
    document has its follower in its own block and no order of all rows is needed.
    """
    blocks = docs.select("doc_id", "text", neighbour_blocks(docs, per_block).alias("block"))
    firsts = blocks.groupBy("block").agg(F.min_by(F.struct("doc_id", "text"), F.struct("doc_id", F.xxhash64("text"))).alias("first"))
    # Block numbers alone pass through one task: one for thousands of documents.
    before = blocks.select("block").distinct().select("block", F.coalesce(
        F.lag("block").over(Window.orderBy("block")), F.max("block").over(Window.partitionBy())).alias("host"))
    guests = firsts.join(before, "block").select("first.doc_id", "first.text", F.col("host").alias("block"))
    return blocks.withColumn("guest", F.lit(False)).union(guests.withColumn("guest", F.lit(True)))


def document_fingerprints(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Fingerprints of documents (doc_id, text) and of their edited texts.

    The edited text has its last quarter replaced by the start of the next document,
    as many characters or all it has.  Null counts as empty; documents that
    share a doc_id follow one another.
    """
    in_order = Window.partitionBy("block").orderBy("guest", "doc_id", "tie")
    known = in_lexicon(terms)
    blocks = with_followers(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))).withColumn("tie", F.xxhash64("text"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - quarter), F.substring("next", F.lit(1), quarter))
    keys = ["block", "guest", "doc_id", "tie", "n_chars"]
    texts = blocks.withColumn("next", F.lead("text", 1, "").over(in_order)) \
        .withColumn("n_chars", F.char_length("text").cast("bigint")).select(*keys, "text", edited.alias("edited"))
    hashed = texts.select(*keys, F.sha2("edited", 256).alias("edited_sha256"),
                          term_hashes(F.col("text")).alias("own"), term_hashes(F.col("edited")).alias("changed"))
    keys.append("edited_sha256")
    found = hashed.select(*keys, "own", "changed", F.sort_array(known(F.col("own"))).alias("own_known"),
                          F.sort_array(known(F.col("changed"))).alias("changed_known"))
    printed = found.select(*keys, F.size("own_known").alias("terms"), F.size("changed_known").alias("changed_terms"),
                           fingerprint(F.col("own_known"), F.hash(F.sort_array("own"))).alias("print"),
                           fingerprint(F.col("changed_known"), F.hash(F.sort_array("changed"))).alias("edited_print"))
    beside = printed.withColumn("next_print", F.lead("print").over(in_order)).withColumn("next_terms", F.lead("terms").over(in_order))
    text = lambda c: F.array_join(F.transform(c, lambda h: F.lower(F.hex(h.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))))), ".")
    return beside.where("not guest").select(
        "doc_id", "n_chars", "edited_sha256", text("print").alias("fingerprint"), text("edited_print").alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print"), F.greatest("terms", "changed_terms")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print"), F.greatest("terms", "next_terms")).alias("near_next"))


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document of the corpus, and compare it with its edited text and with the next document."""
    docs = read_table(spark, root, "documents")
    return document_fingerprints(docs, lexicon(docs))
