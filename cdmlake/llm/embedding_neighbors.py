"""Near-duplicate vectors by sorted projection passes.

In each pass all vectors are sorted by a string of random hyperplane bits of their
own, and each is compared with a bounded window of neighbours. Verified neighbours are
united over all passes. The string starts with the nearest of a few vectors drawn for the pass, and
the hyperplanes go through the centre of what lies around it. A crowded region is thus cut as
finely as any other. How many passes it takes until a pair at the threshold has met in a
window is estimated from how crowded a bounded sample is.

Windows only have to connect a group, not to list its pairs: the links of each vector
are counted afterwards inside its group, block against block. Blocks hold vectors at
similar angles to the group's first one. Where the angles alone decide that all or no
vectors of two blocks are linked, nothing is compared, so a large group of near copies
costs no more than its size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmlake.llm.rows import SLICE_ROWS, add_columns
from cdmlake.operators.components import connected_components

BITS = 44  # in a sort key, after the cell
CELLS = 16  # that a pass starts from
WINDOW = 256  # neighbours on each side that every vector is compared with
CHANCE = 0.99  # that a pair at the threshold meets in some pass
SAMPLE = 8192  # vectors that regions and passes are fitted on
TRIALS = 200  # of these that passes are estimated from
# Where unlinked vectors lie almost as close as linked ones, even this many passes can miss pairs.
MAX_PASSES = 200
RINGS = 64  # angles to a group's first vector that are told apart
BLOCK = 1024  # vectors in a block, about


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and unit, the vector at length 1; null if it is null, zero or holds a null or non-finite component."""
    def row(values):
        if not values or None in values:
            return (None,)
        vector = np.array(values, np.float64)
        largest = np.abs(vector).max()
        if not (0 < largest < np.inf):
            return (None,)
        vector /= largest
        return ((vector / np.linalg.norm(vector)).tolist(),)

    return add_columns(vectors.select("vec_id", "embedding"), ["embedding"], "unit array<double>", lambda: row).drop("embedding")


class Regions:
    """What the passes sort by: for each, vectors drawn from the sample, the centre of those nearest to each, and hyperplanes."""

    def __init__(self, sample: np.ndarray, seed: int):
        self.sample, self.seed = sample, seed
        self.cells: list[tuple[np.ndarray, np.ndarray]] = []

    def draw(self, number: int) -> None:
        """Have at least ``number`` passes."""
        for k in range(len(self.cells), number):
            drawn = self.sample[np.random.default_rng([self.seed, k]).permutation(len(self.sample))[:CELLS]]
            nearest = (self.sample @ drawn.T).argmax(axis=1)
            self.cells.append((drawn, np.array([self.sample[nearest == i].mean(axis=0) if (nearest == i).any() else v for i, v in enumerate(drawn)])))

    def place(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector in pass ``k``, and the vector as seen from the cell's centre."""
        drawn, centres = self.cells[k]
        cell = (vectors @ drawn.T).argmax(axis=1)
        return cell, vectors - centres[cell]

    def codes(self, vectors: np.ndarray, k: int) -> np.ndarray:
        cell, seen = self.place(vectors, k)
        planes = np.random.default_rng([self.seed, k, BITS]).standard_normal((vectors.shape[1], BITS))
        return (cell.astype(np.int64) << BITS) + (seen @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])


def same_side(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Chance that a random hyperplane leaves both vectors on one side, for all rows of ``a`` and ``b``."""
    lengths = np.linalg.norm(a, axis=-1) * np.linalg.norm(b, axis=-1)
    return 1 - np.arccos(np.clip((a * b).sum(axis=-1) / np.maximum(lengths, 1e-12), -1, 1)) / math.pi


def passes(regions: Regions, rows: int, threshold: float) -> int:
    """Passes after which a pair at the threshold has met with CHANCE, also in the most crowded tenth of the table.

    Each trial vector gets a partner at the threshold, in any direction. They meet once they share a cell and as many
    bits as tell a window from the vectors around.
    """
    sample, rng = regions.sample, np.random.default_rng(regions.seed)
    trial = sample[rng.permutation(len(sample))[:TRIALS]]
    met = np.zeros(len(trial))
    regions.draw(4)
    for k in range(4):
        cell, seen = regions.place(sample, k)
        own_cell, own = regions.place(trial, k)
        for i, vector in enumerate(trial):
            others = (cell == own_cell[i]) & (sample @ vector < threshold)
            if not others.any():
                met[i] += 1
                continue
            side = same_side(own[i], seen[others])
            around = [rows / len(sample) * (side ** bits).sum() for bits in range(BITS + 1)]
            bits = next((n for n, crowd in enumerate(around) if crowd <= WINDOW), BITS)
            towards = rng.standard_normal(len(vector))
            towards -= (towards @ vector) * vector
            partner = threshold * vector + math.sqrt(1 - threshold ** 2) * towards / max(np.linalg.norm(towards), 1e-12)
            its_cell, its = regions.place(partner[None], k)
            met[i] += (its_cell[0] == own_cell[i]) * same_side(own[i], its[0]) ** bits
    meet = float(np.quantile(met / 4, 0.1)) if len(trial) else 1.0
    return min(MAX_PASSES, max(4, math.ceil(math.log(1 - CHANCE) / math.log(1 - min(max(meet, 1e-9), 0.999)))))


def window_links(units: DataFrame, rows: int, threshold: float, seed: int) -> DataFrame:
    """Links (src, dst) that connect what the windows of all passes found alike."""
    width = units.agg(F.max(F.size("unit"))).first()[0] or 1
    drawn = units.orderBy(F.xxhash64("vec_id", F.lit(seed)), "vec_id").limit(SAMPLE).select("unit").collect()
    sample = np.zeros((len(drawn), width))
    for i, row in enumerate(drawn):
        sample[i, :len(row.unit)] = row.unit
    regions = Regions(sample, seed)
    rounds = passes(regions, rows, threshold)
    regions.draw(rounds)
    regions.sample = sample[:0]  # tasks need only what was drawn from it
    shared = units.sparkSession.sparkContext.broadcast((seed, regions.cells))

    def keys(batches):
        own_regions = Regions(np.zeros((0, width)), shared.value[0])
        own_regions.cells = shared.value[1]
        for batch in batches:
            for part in (batch.slice(i, SLICE_ROWS) for i in range(0, batch.num_rows, SLICE_ROWS)):
                ids, lists = part.column(0), part.column(1)
                sizes = lists.value_lengths().to_numpy()
                vectors = np.zeros((len(ids), width))
                vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
                for k in range(rounds):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), k, np.int32)), pa.array(own_regions.codes(vectors, k)), ids, lists],
                                                     ["pass", "code", "vec_id", "unit"])

    def compare(batches):
        left_ids, left, left_pass = np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0, np.int32)
        for batch in batches:
            lists = batch.column("unit")
            sizes = lists.value_lengths().to_numpy()
            ids, number = batch.column("vec_id").to_numpy(), batch.column("pass").to_numpy()
            flat, first = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
            src, dst = [], []
            for start in range(0, len(ids), WINDOW):
                end = min(start + WINDOW, len(ids))
                width = sizes[start:end].max()
                block = np.zeros((end - start, width))
                for i in range(start, end):
                    block[i - start, :sizes[i]] = flat[first[i]:first[i + 1]]
                width = max(width, left.shape[1])
                both = np.concatenate([np.pad(left, ((0, 0), (0, width - left.shape[1]))), np.pad(block, ((0, 0), (0, width - block.shape[1])))])
                both_ids, both_pass = np.concatenate([left_ids, ids[start:end]]), np.concatenate([left_pass, number[start:end]])
                linked = (both @ both.T >= threshold) & (both_pass[:, None] == both_pass)
                label = np.arange(len(both_ids))
                while True:  # the earliest row that each is connected to inside the window
                    lower = np.where(linked, label, len(label)).min(axis=1)
                    lower = np.minimum(label, lower)[np.minimum(label, lower)]
                    if (lower == label).all():
                        break
                    label = lower
                apart = label != np.arange(len(label))
                src.append(both_ids[apart])
                dst.append(both_ids[label[apart]])
                left, left_ids, left_pass = block, ids[start:end], number[start:end]
            if src:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))], ["src", "dst"])

    keyed = units.mapInArrow(keys, "pass int, code long, vec_id long, unit array<double>")
    return keyed.repartitionByRange("pass", "code", "vec_id").sortWithinPartitions("pass", "code", "vec_id") \
        .mapInArrow(compare, "src long, dst long").distinct()


def count_links(grouped: DataFrame, threshold: float) -> DataFrame:
    """How many vectors of its own group each vector is linked with: vec_id, n_links.

    ``grouped`` has vec_id, unit and component, the smallest vec_id of the group.
    """
    reach = math.acos(threshold)
    first = grouped.where("vec_id = component").select("component", F.col("unit").alias("first"))
    cosine = F.aggregate(F.zip_with("unit", "first", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    angled = grouped.join(first, "component").withColumn("angle", F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0)))) \
        .withColumn("ring", F.floor(F.col("angle") / math.pi * RINGS)).drop("first")
    parts = angled.groupBy("component", "ring").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    placed = angled.join(parts, ["component", "ring"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))).drop("parts").checkpoint()
    blocks = placed.groupBy("component", "ring", "part").agg(
        F.count("*").alias("n"), F.min("angle").alias("low"), F.max("angle").alias("high")).checkpoint()
    mine = blocks.select("component", *(F.col(c).alias(f"my_{c}") for c in ("ring", "part", "low", "high")))
    met = mine.join(blocks, "component").where(F.greatest(F.col("my_low") - F.col("high"), F.col("low") - F.col("my_high")) <= reach + 1e-9)
    sure = F.col("my_high") + F.col("high") <= reach - 1e-9
    whole = met.where(sure).groupBy("component", "my_ring", "my_part").agg(F.sum("n").alias("n"))
    own = placed.select("vec_id", "component", F.col("ring").alias("my_ring"), F.col("part").alias("my_part"))
    decided = own.join(whole, ["component", "my_ring", "my_part"]).select("vec_id", "n")

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                mine_of = np.array([v["unit"] for v in row["mine"]])
                theirs = np.array([v["unit"] for v in row["theirs"]])
                n = (mine_of @ theirs.T >= threshold).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([v["vec_id"] for v in row["mine"]], pa.int64()), pa.array(n, pa.int64())], ["vec_id", "n"])

    open_pairs = met.where(~sure).select("component", "my_ring", "my_part", "ring", "part")
    members = placed.groupBy("component", "ring", "part").agg(F.collect_list(F.struct("vec_id", "unit")).alias("theirs"))
    mine_members = members.select("component", F.col("ring").alias("my_ring"), F.col("part").alias("my_part"), F.col("theirs").alias("mine"))
    compared = open_pairs.join(members, ["component", "ring", "part"]).join(mine_members, ["component", "my_ring", "my_part"]) \
        .select("mine", "theirs").mapInArrow(compare, "vec_id long, n long")
    return decided.unionByName(compared).groupBy("vec_id").agg((F.sum("n") - 1).alias("n_links"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, seed: int = 11) -> DataFrame:
    """Groups of vectors linked by a cosine of ``threshold`` or more: vec_id, n_links, component_id, kept.

    n_links counts the vectors linked with a row directly, component_id is the
    smallest vec_id reachable over links, and the row with that id is kept. Null and
    zero vectors, those with null or non-finite components, and rows without an id
    are linked with nothing. Vectors of different lengths are compared as if the
    shorter ended in zeros.
    """
    units = unit_vectors(vectors).checkpoint()
    valid = units.where("unit is not null and vec_id is not null")
    groups = connected_components(window_links(valid, valid.count(), threshold, seed)).checkpoint()
    grouped = valid.join(groups, F.col("vec_id") == F.col("vertex")).drop("vertex")
    linked = count_links(grouped, threshold).join(groups, F.col("vec_id") == F.col("vertex")).drop("vertex")
    return units.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
