"""Groups of near-duplicate documents: MinHash signatures in a multi-index Hamming join.

A document is the set of its word shingles. Its signature holds one b-bit
MinHash value per hash function, so two signatures differ in about a share
``1 - J`` of their places when the sets have Jaccard similarity ``J``.

The signature is cut into chunks. If two signatures differ in fewer places
than ``chunks * (errors + 1)``, some chunk differs in at most ``errors``
places (pigeonhole). With one error allowed, a chunk is looked up once for
each place left out, so every such pair shares at least one bucket. With the
default 10 chunks of 6 places that holds for all pairs that differ in up to 19
of 60 places; most pairs beyond it meet too, and a pair of similarity exactly
0.8 is missed with a probability of about 2e-5.

Documents with equal sets are one class from the start. In each bucket the
classes are compared with its leader, the class that meets most others: in a
group of near copies that is one of the least changed. A second leader from
those still apart connects a second group in the same bucket.

What remains in a large bucket is compared by its differences from the leader.
Let ``D`` be the shingles in which a set differs from the leader's. If a set
isn't linked with the leader, any set linked with it has more than about half
of its own ``D`` in common with it. So the two share one of the rarer half of
those shingles, and copies that were changed in different places never meet.
No link between different sets of a bucket is lost, and every link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from batchkit.llm.components import connected_components
from batchkit.llm.tables import fresh_name, written
from batchkit.llm.words import Words, hash_words, mix, runs_of, slices
from batchkit.tables import read_table

CHUNKS = 10
CHUNK_PLACES = 6
SIGNATURE_BITS = 16
#: Buckets of up to so many classes are compared pair by pair.
_FEW = 12
#: Up to so many whole-number ids are sent to every task.
_MOST_SENT_IDS = 1 << 20


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words, and where those of each text begin.

    A text with fewer words, but not none, has one run: all its words.
    """
    counts = words.counts
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    starts = runs_of(words.offsets, length)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(length):
        hashes = mix(hashes + words.hashes[starts + i] + np.uint64(i))
    short = np.flatnonzero((counts < length) & (counts > 0))
    if len(short):
        whole = [_sequence_hash(words.hashes[words.offsets[i]:words.offsets[i + 1]]) for i in short]
        out = np.zeros(offsets[-1], np.uint64)
        full = np.ones(offsets[-1], bool)
        full[offsets[short]] = False
        out[full], out[offsets[short]] = hashes, whole
        hashes = out
    return hashes, offsets


def _sequence_hash(words: np.ndarray) -> np.uint64:
    value = np.full(1, len(words), np.uint64)
    for word in words:
        value = mix(value * np.uint64(3) + word)
    return value[0]


def _distinct_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, and where those of each begin."""
    hashes, offsets = shingle_hashes(hash_words(texts), length)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def _set_ids(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit id for each set of shingles, equal for equal sets; 0 for an empty one."""
    ids = np.zeros(len(offsets) - 1, np.uint64)
    some = np.flatnonzero(np.diff(offsets))
    if len(some):
        ids[some] = mix(np.add.reduceat(mix(hashes ^ np.uint64(0x5BD1E995)), offsets[some])
                        + np.diff(offsets)[some].astype(np.uint64))
    return ids


def _signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of b-bit MinHash values for each set that isn't empty."""
    places = CHUNKS * CHUNK_PLACES
    starts = offsets[:-1][np.diff(offsets) > 0]
    out = np.zeros((len(starts), places), np.uint64)
    if len(starts):
        factors = mix(np.arange(1, places + 1)) | np.uint64(1)
        for i, factor in enumerate(factors):
            product = hashes * factor
            out[:, i] = mix(np.minimum.reduceat(product ^ (product >> np.uint64(29)), starts))
    return out & np.uint64((1 << SIGNATURE_BITS) - 1)


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature the keys of all its chunks, each with one place left out."""
    places = CHUNKS * CHUNK_PLACES
    terms = mix(signatures + (np.arange(places, dtype=np.uint64) << np.uint64(32)))
    sums = terms.reshape(-1, CHUNKS, CHUNK_PLACES).sum(axis=2, dtype=np.uint64)
    return mix(np.repeat(sums, CHUNK_PLACES, axis=1) - terms + mix(np.arange(places)))


def shingle_sets(docs: DataFrame, shingle: int, *, keep: str) -> DataFrame:
    """Shingle sets of ``docs(doc_id, text)``, which also has a ``digest`` of the text for ``keep='ids'``.

    ``keep='ids'`` gives ``(doc_id, digest, n_shingles, class, signature)``;
    ``keep='sets'`` gives ``(class, n_shingles, shingles)``. ``class`` is equal
    for equal sets and null for an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, offsets = _distinct_shingles(batch.column("text"), shingle)
            sizes = np.diff(offsets)
            classes = pa.array(_set_ids(hashes, offsets).view(np.int64), mask=sizes == 0)
            if keep == "sets":
                sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([classes, pa.array(sizes), sets],
                                                 ["class", "n_shingles", "shingles"])
            else:
                packed = np.zeros((len(sizes), CHUNKS * CHUNK_PLACES), "<u2")
                packed[sizes > 0] = _signatures(hashes, offsets)
                signatures = pa.array([row.tobytes() for row in packed], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("digest"), pa.array(sizes), classes, signatures],
                    ["doc_id", "digest", "n_shingles", "class", "signature"])

    schema = ("class long, n_shingles long, shingles array<long>" if keep == "sets"
              else f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest long, n_shingles long, class long, signature binary")
    return docs.mapInArrow(run, schema)


def _buckets(classes: DataFrame) -> DataFrame:
    """``(key, class)`` for every bucket a class is in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2")
            keys = bucket_keys(signatures.reshape(batch.num_rows, -1).astype(np.uint64))
            ids = np.repeat(batch.column("class").to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["key", "class"])

    return classes.select("class", "signature").mapInArrow(run, "key long, class long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the similarity."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
            .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, *, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more, 80 at least.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``(doc_id, n_shingles, component_id, kept)``, a row for each row of
    ``docs``: ``component_id`` is the smallest ``doc_id`` that can be reached
    over links, and ``kept`` marks the document that has it.

    A document without words, or without a ``doc_id``, is linked with nothing
    and kept. Rows that repeat a ``doc_id`` are compared like others.
    """
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id"))
    return _grouped_rows(docs, shingle, percent).select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _grouped_rows(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(doc_id, digest, n_shingles, class, first)`` for each row of ``docs``.

    ``first`` has the smallest ``doc_id`` of the row's group and the class of the
    text it stands for, since a ``doc_id`` may repeat with other texts. It is
    null for rows that are linked with nothing by rule.
    """
    if percent < 80:
        raise ValueError("signatures are cut for similarities of 80 percent or more")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    sketches = written(shingle_sets(docs, shingle, keep="ids"), "sketches")
    linkable = sketches.where("class is not null and doc_id is not null")
    classes = linkable.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"),
                                            F.min("signature").alias("signature"))
    buckets = _buckets(classes)
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = written(buckets.join(shared, "key"), "buckets")
    met_most = members.groupBy("class").agg(F.sum("n").alias("meets"))
    members = written(members.join(met_most, "class"), "members")
    met = members.select("class").distinct()
    firsts = written(classes.select("class", "doc_id", "n_shingles").join(met, "class"), "first-documents")
    needed = firsts.select("doc_id").distinct()
    if isinstance(docs.schema["doc_id"].dataType, IntegralType) and firsts.count() <= _MOST_SENT_IDS:
        needed = F.broadcast(needed)  # so that texts needn't be shuffled
    sets = written(shingle_sets(docs.join(needed, "doc_id", "left_semi"), shingle, keep="sets")
                   .join(met, "class", "left_semi").dropDuplicates(["class"]), "shingles")

    links, components = None, None
    for candidates in (_with_leader, _with_second_leader, _with_rest):
        pairs = candidates(_in_components(members, components), sets, percent)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        fitting = (pairs.join(firsts.toDF("a", "doc_a", "size_a"), "a").join(firsts.toDF("b", "doc_b", "size_b"), "b")
                   .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent).select("a", "b"))
        found = written(_confirmed(fitting, sets, percent), "links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            components = written(_components_by_document(links, firsts), "components")

    whole = linkable.groupBy("class").agg(F.min("doc_id").alias("own"))
    first = F.struct(F.col("own").alias("doc_id"), "class")
    if components is not None:
        whole = whole.join(components, "class", "left")
        first = F.coalesce("first", first)
    # Stored, so that both sides of the join below are plain tables, whose large groups Spark can split.
    whole = written(whole.select("class", first.alias("first")), "first-of-class")
    return sketches.join(whole, "class", "left").select(
        "doc_id", "digest", "n_shingles", "class", F.when(F.col("doc_id").isNotNull(), F.col("first")).alias("first"))


def _components_by_document(links: DataFrame, firsts: DataFrame) -> DataFrame:
    """``(class, component, first)`` of all linked classes.

    Classes are ordered by their smallest ``doc_id``, so the smallest class of a
    component, which names it, also has its smallest ``doc_id``.
    """
    def node(of: str) -> DataFrame:
        return firsts.select(F.col("class").alias(of), F.struct("doc_id", "class").alias(f"node_{of}"))

    nodes = links.join(node("a"), "a").join(node("b"), "b").select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    return connected_components(nodes).select(F.col("node.class").alias("class"), F.col("component.class").alias("component"),
                                              F.col("component").alias("first"))


def _in_components(members: DataFrame, components: DataFrame | None) -> DataFrame:
    """``members`` with the ``component`` of each class, itself where it has no links yet."""
    if components is None:
        return members.withColumn("component", F.col("class"))
    return members.join(components.select("class", "component"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))


def _open_buckets(members: DataFrame) -> DataFrame:
    """``(key, leader, size)`` of the buckets whose classes aren't all connected."""
    return members.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
        F.max(F.struct("meets", "class", "component")).alias("leader")).where("low < high").select("key", "leader", "size")


def _with_leader(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each class of a bucket with the leader, unless they are connected."""
    return members.join(_open_buckets(members), "key").where("component <> leader.component").select(
        F.col("leader.class").alias("a"), F.col("class").alias("b"))


def _with_second_leader(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The classes that aren't connected with the leader, with a leader of their own."""
    apart = members.join(_open_buckets(members), "key").where("component <> leader.component").drop("leader", "size")
    return _with_leader(apart, sets, percent)


def _with_rest(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of a bucket that can still be links: every pair of a few classes, else by their differences."""
    buckets = written(_open_buckets(members), "open-buckets")
    few = members.join(buckets.where(F.col("size") <= _FEW), "key").select("key", "class", "component", "leader")
    direct = (few.where("component <> leader.component").select("key", F.col("class").alias("a"), F.col("component").alias("of_a"))
              .join(few, "key").where("component <> of_a").select("a", F.col("class").alias("b")))
    many = members.join(buckets.where(F.col("size") > _FEW), "key").select(
        F.col("leader.class").alias("leader"), "class", "component").distinct()
    return direct.union(_sharing_differences(many, sets, percent))


def _sharing_differences(led: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of ``led(leader, class, component)`` that differ from their leader alike.

    Holds every link between two classes of a leader that aren't connected yet
    and of which ``a`` isn't linked with the leader.

    With ``c = (100 - percent) / (100 + percent)``, sets x and y are linked if
    they differ in at most ``c * (|x| + |y|)`` shingles. If x differs from the
    leader L in more than ``c * (|x| + |L|)``, a link with y needs more than
    ``(|D| + c * (|L| - |y|)) / 2`` of the shingles D in which y differs from L
    to be among those of x. So one of them is within the first ``reach`` of D,
    in any order that is the same for all; rare ones come first here. At the
    first shingle they share, enough others must also be left in both.
    """
    of_leader = sets.select(F.col("class").alias("leader"), F.col("shingles").alias("of_leader"))
    compared = led.join(of_leader, "leader").join(sets.select("class", "shingles"), "class").select(
        "leader", "class", "component", F.size("of_leader").alias("m"), F.size("shingles").alias("size"),
        F.concat(F.array_except("shingles", "of_leader"), F.array_except("of_leader", "shingles")).alias("differing"))
    differing = F.size("differing")
    reach = differing - F.floor((differing * (100 + percent) + (F.col("m") - F.col("size")) * (100 - percent)) / (2 * (100 + percent)))
    apart = differing * (100 + percent) > (F.col("m") + F.col("size")) * (100 - percent)
    shingles = written(compared.select("leader", "class", "component", "size", differing.alias("differing"), reach.alias("reach"),
                                       apart.alias("apart"), F.explode("differing").alias("shingle")), "differences")
    counts = shingles.groupBy("leader", "shingle").agg(F.count("*").alias("n"), F.max("apart").alias("sought"))
    place = F.row_number().over(Window.partitionBy("leader", "class").orderBy("n", "shingle"))
    placed = (shingles.join(counts, ["leader", "shingle"]).withColumn("left", F.col("differing") - place + 1)
              .where("n > 1 and sought"))
    a, b = placed.where("apart").alias("a"), placed.where("differing - left < reach").alias("b")
    common = F.least("a.left", "b.left") * 2 * (100 + percent)
    needed = ((F.col("a.differing") + F.col("b.differing")) * (100 + percent)
              - (F.col("a.size") + F.col("b.size")) * (100 - percent))
    return a.join(b, (F.col("a.leader") == F.col("b.leader")) & (F.col("a.shingle") == F.col("b.shingle"))
                  & (F.col("a.component") != F.col("b.component")) & (common >= needed)).select(
        F.col("a.class").alias("a"), F.col("b.class").alias("b"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` by two-word shingles at a similarity of 0.8."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=2)


def drop_near_duplicates(docs: DataFrame, *, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, one of its smallest ``doc_id``.

    Documents without words or without a ``doc_id`` all stay. A ``doc_id`` may
    repeat with other texts: each row is judged by its own text.
    """
    rows = written(_grouped_rows(docs, shingle, percent).where("first is not null").select(
        "doc_id", "digest", "class", ((F.col("doc_id") == F.col("first.doc_id")) & (F.col("class") == F.col("first.class"))).alias("chosen")),
        "grouped")
    # A group's chosen document can have several rows: copies, or texts that differ in blanks or case only.
    repeated = rows.where("chosen").groupBy("doc_id", "class").agg(F.min("digest").alias("least"), F.count("*").alias("n")).where("n > 1")
    others = rows.join(repeated, ["doc_id", "class"]).where("digest <> least").select("doc_id", "digest")
    once = repeated.select("doc_id", F.col("least").alias("digest"))
    dropped = rows.where("not chosen").select("doc_id", "digest").union(others).distinct()

    digest = fresh_name(docs, "digest")
    marked, key = docs.withColumn(digest, F.xxhash64("text")), ["doc_id", digest]
    stay = marked.join(dropped.union(once).toDF(*key), key, "left_anti")
    single = marked.join(once.toDF(*key), key, "left_semi").dropDuplicates(key)
    return stay.select(*docs.columns).unionByName(single.select(*docs.columns))
