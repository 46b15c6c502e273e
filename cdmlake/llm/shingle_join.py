"""Similarity join on word shingles by vertical partitioning.

All shingles have one global order, that of their 64-bit hashes, which is cut into
fragments. Two documents that are similar enough differ in fewer shingles than there
are fragments, so they agree on a whole fragment: documents with equal fragments are
the candidates. Where a document has enough other shingles, its fragments leave out the
most common ones, so a passage that many documents share makes no candidates. A candidate pair's overlap is counted in
each fragment of the order on its own and summed per pair.

Documents with equal shingle sets are one class and are compared once. A group of
candidates is first compared with one leader, which connects most near copies. The
rest meets block against block, but for the members of one component, which are connected already: two
members become a pair only where they are not yet connected, and their sizes and the parities of their
bins leave room for enough overlap. At first each member is paired only with the most promising other of a
block, which connects most of what can be. A large group of near copies thus needs no pair of each two members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmlake.llm.rows import add_columns, quoted
from cdmlake.operators.components import connected_components
from cdmlake.session import checkpoint_root

PARTS = 16  # fragments in which overlaps are counted
SKETCH_BITS = 512
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
# Keys up to this many are sent to the rows they pick (16 MB); more of them are joined by a shuffle.
BROADCAST_KEYS = 2_000_000
SIZE_STEP = 1.5  # from one size class to the next
FEW_FRAGMENTS = 16  # below this many, the order is cut in RECUTS ways, as some fragments may be empty
RECUTS = 4
COMMON_SHARE = 2_000  # a shingle is common if one in so many documents has it,
LEAST_COMMON = 3  # and at least so many do
MOST_HELD = 4_000_000  # shingles that a task counts together
ROWS_SENT = 1 << 18  # from a task to Spark at a time
BLOCK = 1024  # members of a group in a block, about


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class WordHashes:
    """Hashes of the words of a text, all at once; the tables for this are built once a task."""

    def __init__(self) -> None:
        self.values = mixed(np.arange(1, 257, dtype=np.uint64) * FACTOR)
        self.outside = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))

    def __call__(self, text: bytes) -> np.ndarray:
        """One hash for each word, in order: a sum over its bytes, weighted by powers of FACTOR from its start."""
        raw = np.frombuffer(text, np.uint8)
        gaps = np.ones(len(raw) + 2, bool)
        gaps[1:-1] = self.outside[raw]
        edges = np.flatnonzero(gaps[1:] != gaps[:-1])
        starts, ends = edges[::2], edges[1::2]
        power = np.full(len(raw) + 1, FACTOR)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self.values[raw] * np.multiply.accumulate(power)[:-1], out=sums[1:])
        power[:] = INVERSE
        return mixed((sums[ends] - sums[starts]) * np.multiply.accumulate(power)[starts])


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words, A-Z lower-cased.

    A shorter text is one shingle; a null text or one without words has none.
    """
    ids = hashes(text.encode("utf-8", "surrogatepass").lower()) if text else np.zeros(0, np.uint64)
    if not len(ids):
        return ids
    size = min(size, len(ids))
    runs = np.full(len(ids) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * FACTOR + ids[i:i + len(runs)]
    runs = np.sort(mixed(runs))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mixed(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True)).view(np.int64)[0])


def parities(shingles: np.ndarray) -> list[int]:
    """Whether an odd number of shingles falls into each of SKETCH_BITS bins, as 64-bit words.

    Every bin in which two sets disagree holds a shingle that only one of them has.
    """
    bins = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bins.astype(np.uint8)).view(np.int64).tolist()


def size_classes(size: int, similarity: int) -> list[tuple[int, int]]:
    """(class, fragments) for the class of a set's own size and those of larger sets it could match.

    Two sets of at most ``top`` shingles that are similar enough differ in fewer
    shingles than the class has fragments.
    """
    found, number, top = [], 0, 4
    while True:
        if top >= size:
            found.append((number, 2 * top * (100 - similarity) // (100 + similarity) + 1))
        if top * similarity >= 100 * size:
            return found
        number, top = number + 1, int(top * SIZE_STEP) + 1


def among(shingles: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which shingles are among the chosen ones; both are sorted."""
    if not len(chosen):
        return np.zeros(len(shingles), bool)
    # A search costs far less than merging the two for each text.
    return chosen[np.searchsorted(chosen, shingles).clip(max=len(chosen) - 1)] == shingles


def signatures(shingles: np.ndarray, similarity: int, common: np.ndarray) -> np.ndarray:
    """A hash of each non-empty fragment's content, for each size class that the set takes part in.

    ``common`` shingles, sorted, are left out where enough others remain. As similar
    sets differ in fewer shingles than there are fragments, two of them always have
    one way of leaving out or keeping in common.
    """
    found = [np.zeros(0, np.uint64)]
    rare = shingles[~among(shingles, common)]
    for number, fragments in size_classes(len(shingles), similarity) if len(shingles) else []:
        few = fragments < FEW_FRAGMENTS
        enough = fragments * (2.5 if few else 1.5)
        chosen = [(0, rare)] * (len(rare) >= enough) + [(1, shingles)] * (len(rare) < enough + fragments)
        for kind, own in chosen if fragments > 1 else []:
            for cut in range(RECUTS if few else 1):
                order = own if not cut else np.sort(mixed(own + np.uint64(cut)))
                fragment = ((order >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
                first = np.flatnonzero(np.concatenate([[True], fragment[1:] != fragment[:-1]]))
                place = (np.uint64((number * RECUTS + cut) * 2 + kind) << np.uint64(40)) + fragment[first]
                found.append(mixed(np.add.reduceat(mixed(order), first) + mixed(place)))
    return np.concatenate(found)


def keyed_sets(docs: DataFrame, shingle: int) -> DataFrame:
    """Add n_shingles, set_key and parities; the last two are null for an empty set."""
    def start():
        hashes = WordHashes()

        def row(text):
            own = shingle_set(text, shingle, hashes)
            return (len(own), set_key(own), parities(own)) if len(own) else (0, None, None)

        return row

    return add_columns(docs, ["text"], "n_shingles long, set_key long, parities array<long>", start)


def counted_in_runs(docs: DataFrame, shingle: int, chosen: np.ndarray | None = None) -> DataFrame:
    """How many documents have each shingle: shingle, n. Each task counts its documents in runs and adds these up.

    With ``chosen``, sorted, only these are counted. Without, n is how many documents more than ``spare`` have the
    shingle, and those that no more have are left out; spare is just below one in COMMON_SHARE of the task's
    documents. A row without a shingle has the task's spare.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(chosen)

    def add(sets, found, n, spare):
        """Add a run to the counts ``n`` of the sorted shingles ``found``, then take ``spare`` from each."""
        keys = np.concatenate([found[:0], *sets])
        sets.clear()
        keys.sort()
        often = keys[:max(0, len(keys) - spare)]
        often = often[often == keys[spare:]]
        both = np.union1d(often, found)
        total = np.searchsorted(keys, both, "right") - np.searchsorted(keys, both) - spare
        total[np.searchsorted(both, found)] += n
        return both[total > 0], total[total > 0]

    def rows(found, n):
        for i in range(0, len(found), ROWS_SENT):
            yield pa.RecordBatch.from_arrays([pa.array(found[i:i + ROWS_SENT].view(np.int64)), pa.array(n[i:i + ROWS_SENT])], ["shingle", "n"])

    def run(batches):
        hashes, sets, held, read, taken = WordHashes(), [], 0, 0, 0
        found, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for text in (t.as_py() for batch in batches for t in batch.column(0)):
            own = shingle_set(text, shingle, hashes)
            sets.append(own if wanted.value is None else own[among(own, wanted.value)])
            held, read = held + len(sets[-1]), read + 1
            if held > MOST_HELD:
                # One is left to take from the last run: however short that is, its rare shingles are then left out too.
                spare = max(0, (read - 1) // COMMON_SHARE - taken - 1) if wanted.value is None else 0
                found, n = add(sets, found, n, spare)
                held, taken = 0, taken + spare
                if len(found) > MOST_HELD:
                    yield from rows(found, n)
                    found, n = found[:0], n[:0]
        spare = max(0, read - 1) // COMMON_SHARE - taken if wanted.value is None else 0
        yield from rows(*add(sets, found, n, spare))
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([taken + spare], pa.int64())], ["shingle", "n"])

    return docs.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def common_shingles(docs: DataFrame, shingle: int = 4) -> np.ndarray:
    """Sorted shingles that one in COMMON_SHARE documents has, and at least LEAST_COMMON, counted over all documents.

    A first pass finds those that can be common: a shingle has at most the spare of each task and what
    it has above that. A second pass counts these in every document.
    """
    n_docs = docs.count()
    enough = max(LEAST_COMMON, -(-n_docs // COMMON_SHARE))
    # Small partitions are read together, as few documents say little about what is common.
    above = counted_in_runs(docs.coalesce(max(1, n_docs // (2 * COMMON_SHARE))), shingle).checkpoint()
    spare = above.where("shingle is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    possible = above.where(F.col("shingle").isNotNull() & (F.col("n") + spare >= enough)).select("shingle").toArrow()
    chosen = np.sort(possible["shingle"].to_numpy().view(np.uint64))
    if not spare or not len(chosen):
        return chosen
    found = counted_in_runs(docs, shingle, chosen).where(F.col("shingle").isNotNull() & (F.col("n") >= enough)).select("shingle").toArrow()
    return np.sort(found["shingle"].to_numpy().view(np.uint64))


def picked(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among ``keys``, a checkpointed frame of distinct values."""
    few = keys.count() <= BROADCAST_KEYS
    return rows.join(F.broadcast(keys) if few else keys, column, "left_semi")


def equal_fragments(docs: DataFrame, shingle: int, similarity: int, common_ones: np.ndarray) -> DataFrame:
    """Pairs of signature and set_key of all signatures that two or more different sets have."""
    common = docs.sparkSession.sparkContext.broadcast(common_ones)

    def run(batches):
        seen, hashes = set(), WordHashes()
        for batch in batches:
            found, keys = [], []
            for text in batch.column(0).to_pylist():
                own = shingle_set(text, shingle, hashes)
                if len(own) and (key := set_key(own)) not in seen:
                    seen.add(key)
                    found.append(signatures(own, similarity, common.value))
                    keys.append(np.full(len(found[-1]), key))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(keys))],
                                                 ["signature", "set_key"])

    alike = Window.partitionBy("signature")
    return docs.select("text").mapInArrow(run, "signature long, set_key long") \
        .withColumns({"low": F.min("set_key").over(alike), "high": F.max("set_key").over(alike)}) \
        .where("low < high").select("signature", "set_key").distinct()


def fragments_of(docs: DataFrame, shingle: int) -> DataFrame:
    """The shingles of each set, one row for each part of the global order: set_key, part, shingles.

    A part holds a sixteenth of the order, so the next 32 bits tell its shingles apart.
    """
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            keys, parts, shingles = [], [], []
            for text in batch.column(0).to_pylist():
                own = shingle_set(text, shingle, hashes)
                ends = np.searchsorted(own, np.arange(1, PARTS, dtype=np.uint64) << np.uint64(60))
                for part, piece in enumerate(np.split((own >> np.uint64(28)).astype(np.uint32).view(np.int32), ends)):
                    if len(piece):
                        keys.append(set_key(own))
                        parts.append(part)
                        shingles.append(piece)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(parts, pa.int32()),
                                              pa.array(shingles, pa.list_(pa.int32()))], ["set_key", "part", "shingles"])

    return docs.select("text").mapInArrow(run, "set_key long, part int, shingles array<int>")


def similar(pairs: DataFrame, fragments: DataFrame, classes: DataFrame, similarity: int) -> DataFrame:
    """Those of the pairs (a, b) of set keys that are similar enough, as src and dst."""
    of = [classes.select(F.col("set_key").alias(k), F.col("n_shingles").alias(f"n_{k}"), F.col("parities").alias(f"odd_{k}")) for k in "ab"]
    # Sets of too different sizes, or that disagree in too many bins, cannot be similar.
    disagree = sum(F.bit_count(F.col("odd_a")[i].bitwiseXOR(F.col("odd_b")[i])) for i in range(SKETCH_BITS // 64))
    pairs = pairs.join(of[0], "a").join(of[1], "b") \
        .where((100 * F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
               & ((100 + similarity) * disagree <= (100 - similarity) * (F.col("n_a") + F.col("n_b")))) \
        .drop("odd_a", "odd_b").checkpoint()
    fragments = picked(fragments, pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct().checkpoint(), "set_key")
    left = fragments.select(F.col("set_key").alias("a"), "part", F.col("shingles").alias("of_a"))
    right = fragments.select(F.col("set_key").alias("b"), "part", F.col("shingles").alias("of_b"))
    shared = pairs.select("a", "b").join(left, "a").join(right, ["b", "part"]) \
        .groupBy("a", "b", "part").agg(F.max(F.size(F.array_intersect("of_a", "of_b"))).alias("n")).groupBy("a", "b").agg(F.sum("n").alias("shared"))
    return shared.join(pairs, ["a", "b"]) \
        .where(100 * F.col("shared") >= similarity * (F.col("n_a") + F.col("n_b") - F.col("shared"))) \
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Sorted rows cut where one of the ``keys`` changes, also across batches."""
    left = None
    for batch in batches:
        rows = pa.concat_batches([left, batch]) if left else batch
        if not rows.num_rows:
            continue
        changed = np.zeros(rows.num_rows - 1, bool)
        for key in keys:
            values = rows.column(key).to_numpy()
            changed |= values[1:] != values[:-1]
        starts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for start, end in zip(starts, starts[1:]):
            yield rows.slice(start, end - start)
        left = rows.slice(starts[-1])
    if left:
        yield left


def pairs_apart(groups: DataFrame, labelled: DataFrame, similarity: int, nearest: bool) -> DataFrame:
    """Pairs (a, b) of members of one group that may be similar and lie in different components.

    ``groups`` has signature and set_key; ``labelled`` has set_key, n_shingles, parities
    and component. Groups are cut into blocks, and each two blocks meet in a task. With ``nearest``, each member of
    one block is paired only with the other's member that it disagrees with least.
    """
    def compare(batches):
        for rows in whole_groups(batches, ["signature", "low", "high"]):
            part, low, high = (rows.column(c).to_numpy() for c in ("part", "low", "high"))
            key, size, component = (rows.column(c).to_numpy() for c in ("set_key", "n_shingles", "component"))
            odd = rows.column("parities").flatten().to_numpy().reshape(len(key), -1)
            i, j = np.flatnonzero(part == low), np.flatnonzero(part == high)
            disagree = np.zeros((len(i), len(j)), np.int64)
            for word in range(odd.shape[1]):
                disagree += np.bitwise_count((odd[i, word, None] ^ odd[None, j, word]).view(np.uint64))
            n_a, n_b = size[i, None], size[None, j]
            open_pairs = (component[i, None] != component[None, j]) \
                & (100 * np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b)) \
                & ((100 + similarity) * disagree <= (100 - similarity) * (n_a + n_b))
            if nearest and open_pairs.any():
                share = np.where(open_pairs, disagree / (n_a + n_b), np.inf)
                chosen = np.zeros_like(open_pairs)
                chosen[np.arange(len(i)), share.argmin(axis=1)] = True
                chosen[share.argmin(axis=0), np.arange(len(j))] = True
                open_pairs &= chosen
            a, b = np.nonzero(open_pairs)
            if len(a):
                a, b = key[i[a]], key[j[b]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    members = groups.join(labelled, "set_key")
    # Members of one component, in large groups mostly the largest, need not meet each other. They fill the first blocks.
    homes = members.groupBy("signature").agg(F.min("component").alias("home"), F.max("component").alias("last")).where("home < last").drop("last")
    members = members.join(homes, "signature").withColumn("outside", F.col("component") != F.col("home")).drop("home")
    blocks = members.groupBy("signature").agg(F.ceil(F.count_if(~F.col("outside")) / BLOCK).alias("inner"),
                                              F.ceil(F.count_if("outside") / BLOCK).alias("outer"))
    spread = F.xxhash64("set_key")
    placed = members.join(blocks, "signature") \
        .withColumn("part", F.when(F.col("outside"), F.col("inner") + F.pmod(spread, F.col("outer"))).otherwise(F.pmod(spread, F.col("inner")))) \
        .withColumn("other", F.explode(F.sequence(F.when(F.col("outside"), F.lit(0).cast("long")).otherwise(F.col("inner")),
                                                  F.col("inner") + F.col("outer") - 1))) \
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("inner", "outer", "other", "outside")
    return placed.repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high") \
        .mapInArrow(compare, "a long, b long").distinct()


def grouped(docs: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """Every document without its text, with n_shingles and ``first``, the smallest (doc_id, text_key) of its group.

    ``docs`` has doc_id, text and text_key.
    """
    checkpoint_root(docs.sparkSession)
    sets = keyed_sets(docs, shingle).drop("text").checkpoint()
    common = common_shingles(docs, shingle)
    own = F.struct("doc_id", "text_key")
    classes = sets.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min(own).alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("parities").alias("parities"))
    groups = equal_fragments(docs.where("doc_id is not null"), shingle, similarity, common).checkpoint()
    classes = classes.join(groups.select("set_key").distinct(), "set_key").checkpoint()
    fragments = fragments_of(picked(docs, classes.select("least.doc_id").distinct(), "doc_id"), shingle).checkpoint()
    # The smallest set of each group leads, and all others are compared with it.
    lead = groups.groupBy("signature").agg(F.min("set_key").alias("a"))
    pairs = groups.withColumnRenamed("set_key", "b").join(lead, "signature").where("a != b").select("a", "b").distinct()
    linked = connected_components(similar(pairs, fragments, classes, similarity)).checkpoint()
    others = groups.join(lead, "signature").where("a != set_key").drop("a")
    for nearest in (True, False):
        # Spark deletes the shuffle files of finished rounds once the driver has collected their handles.
        docs.sparkSession.sparkContext._jvm.System.gc()
        labelled = classes.join(linked, F.col("set_key") == F.col("vertex"), "left").select(
            "set_key", "n_shingles", "parities", F.coalesce("component", "set_key").alias("component"))
        found = similar(pairs_apart(others, labelled, similarity, nearest), fragments, classes, similarity)
        linked = connected_components(found.unionByName(linked.select(F.col("vertex").alias("src"), F.col("component").alias("dst")))).checkpoint()
    heads = linked.join(classes, F.col("vertex") == F.col("set_key")).groupBy("component").agg(F.min("least").alias("head"))
    heads = linked.join(heads, "component").select(F.col("vertex").alias("set_key"), "head")
    copies = sets.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min(own).alias("least"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    first = F.when(F.col("doc_id").isNotNull(), F.coalesce("head", "least", own))
    return sets.join(copies, "set_key", "left").join(heads, "set_key", "left").select("doc_id", "text_key", "n_shingles", first.alias("first"))


def components(docs: DataFrame, shingle: int = 5, similarity: int = 80) -> DataFrame:
    """The group of near copies of each document: doc_id, n_shingles, component_id.

    Two documents are linked when their shingle sets share ``similarity`` per cent of
    their union. component_id is the smallest doc_id reachable over links, the
    document's own included. A document without words or without an id is
    linked with nothing. Of rows that share an id, each is grouped by its own text.
    """
    return grouped(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), shingle, similarity) \
        .select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, shingle: int = 5, similarity: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; documents without an id stay.

    Rows are told apart by id and text: a text that is no copy stays even if another row has its id. Of rows
    with the same id and text, one stays.
    """
    rows = grouped(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), shingle, similarity).where("doc_id is not null").checkpoint()
    copies = rows.where(F.struct("doc_id", "text_key") != F.col("first")).select("doc_id", "text_key").distinct()
    repeated = rows.groupBy("doc_id", "text_key").count().where("count > 1").select("doc_id", "text_key")
    whole = F.struct(*map(F.col, map(quoted, docs.columns))).alias("doc")
    keyed = docs.select(whole, "doc_id", F.xxhash64("text").alias("text_key")).join(copies, ["doc_id", "text_key"], "left_anti")
    once = keyed.join(repeated, ["doc_id", "text_key"], "left_semi").groupBy("doc_id", "text_key").agg(F.first("doc").alias("doc"))
    return keyed.join(repeated, ["doc_id", "text_key"], "left_anti").select("doc").unionByName(once.select("doc")).select("doc.*")
