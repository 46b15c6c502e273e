"""Quality rules: repetition limits and bands of character n-gram perplexity.

The model is modified Kneser-Ney. Its highest order has n-grams of five real characters, in any
script, counted over every document by Spark, so the model grows with the corpus. A document is
judged by what all others hold: its own counts are taken out first. The most frequent n-grams are
broadcast, and the rest are joined to the documents that hold them.

What the discounted n-grams leave open goes to lower orders, over 32 classes of characters (letters
without case or accent, white space, digits, punctuation, symbols, other scripts), and in a class to each
character by how many different beginnings it follows.
The characters show odd spelling, the classes alone an odd make-up, such as symbols
strewn among words. Each language has its own band of usual perplexity for both; documents outside either,
and documents that break a repetition or length rule, are not kept.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdmlake.llm.rows import add_columns, quoted
from cdmlake.session import checkpoint_root

ORDER = 4
BITS = 5  # a character class
SPACE, DIGIT, PUNCTUATION, SYMBOL, OTHER = 0, 27, 28, 29, 30
REACH = 5  # real characters in an n-gram
POINT_BITS = 21  # of a key, for the last character; the rest is a hash of those before it
FREQUENT = 1 << 20  # n-grams that are broadcast
PENDING = 500_000  # n-grams that wait in a task until they are summed or sent on
MOST_COUNTED = 2_000_000  # distinct n-grams that a task counts before it sends them on
LEAST_CHANCE = 1e-12
FEWEST_WORDS = 20
MOST_REPEATED = 30  # per cent of words
WINDOW = 8
# Quartile distances that a long document may lie from its language's median.
BAND_WIDTH = 4.0
MEASURES = ["log_perplexity", "class_log_perplexity"]
# Characters at which chance alone doubles the squared spread of a text's mean.
SHORT_TEXT = 400
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def class_table() -> np.ndarray:
    """The class of each code point below 0x3000; all above count as other scripts."""
    table = np.full(0x3001, OTHER, np.uint32)
    for point in range(0x3000):
        char = chr(point)
        base = unicodedata.normalize("NFKD", char)[0].lower()
        kind = unicodedata.category(char)[0]
        if char.isspace() or kind in "CZ":
            table[point] = SPACE
        elif "a" <= base <= "z":
            table[point] = ord(base) - ord("a") + 1
        elif kind == "N":
            table[point] = DIGIT
        elif kind == "P" and char not in "#*%&":
            table[point] = PUNCTUATION
        elif kind in "PS":
            table[point] = SYMBOL
    return table


def ngram_keys(text: str, table: np.ndarray) -> np.ndarray:
    """The packed n-gram that ends at each character; the text is led in by spaces."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.zeros(len(points) + ORDER - 1, np.uint32)
    classes[ORDER - 1:] = table[np.minimum(points, 0x3000)]
    keys = np.zeros(len(points), np.uint32)
    for i in range(ORDER):
        keys = (keys << BITS) | classes[i:i + len(points)]
    return keys


def count_ngrams(docs: DataFrame) -> DataFrame:
    """How often each packed n-gram occurs in all texts: key, n."""
    def run(batches):
        table, total = class_table(), np.zeros(1 << (BITS * ORDER), np.int64)
        waiting, size = [], 0
        for text in (t.as_py() for batch in batches for t in batch.column(0)):
            if text:
                waiting.append(ngram_keys(text, table))
                size += len(waiting[-1])
                if size > PENDING:
                    total += np.bincount(np.concatenate(waiting), minlength=len(total))
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        keys = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(total[keys])], ["key", "n"])

    return docs.select("text").mapInArrow(run, "key int, n long").groupBy("key").agg(F.sum("n").alias("n"))


def found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    """The value stored for each wanted key of a sorted array, else the default."""
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney takes off a count of 0, 1, 2 and 3 or more, from how many n-grams occur 1 to 4 times."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, .9, 1.9, 2.9])


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels of the model, lowest order first, from the counts of the highest order.

    Each has sorted n-grams with their discounted share, and sorted histories with their back-off weight.
    """
    order = np.argsort(keys)
    keys, counts = keys[order].astype(np.int64), counts[order].astype(np.int64)
    levels = []
    for n in range(ORDER, 0, -1):
        off = discounts(*(int((counts == k).sum()) for k in (1, 2, 3, 4)))[np.minimum(counts, 3)]
        histories, where = np.unique(keys >> BITS, return_inverse=True)
        total = np.bincount(where, counts)
        levels.append((keys, (counts - off) / total[where], histories, np.bincount(where, off) / total))
        keys, counts = np.unique(keys & ((1 << (BITS * (n - 1))) - 1), return_counts=True)
    return levels[::-1]


def log_probability(levels: list[tuple[np.ndarray, ...]], keys: np.ndarray) -> np.ndarray:
    """Natural log of the chance of each n-gram's last character after the others."""
    chance = np.full(len(keys), 1 / (1 << BITS))
    for n, (ngrams, share, histories, weight) in enumerate(levels, 1):
        own = keys & ((1 << (BITS * n)) - 1)
        chance = found(ngrams, share, own, 0.0) + found(histories, weight, own >> BITS, 1.0) * chance
    return np.log(np.maximum(chance, 1e-12))


def log_guesses(levels: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """The natural log of the chance of every packed n-gram, worked out piece by piece to save memory."""
    return np.concatenate([log_probability(levels, keys) for keys in np.split(np.arange(1 << (BITS * ORDER), dtype=np.int64), 32)])


def train(docs: DataFrame) -> list[tuple[np.ndarray, ...]]:
    """The model of all texts. At most 32^4 counts reach the driver."""
    counted = count_ngrams(docs).toArrow()
    return kneser_ney(counted["key"].to_numpy(), counted["n"].to_numpy())


def character_keys(text: str) -> np.ndarray:
    """The key of the REACH characters that end at each one; the text is led in by spaces."""
    points = np.frombuffer((" " * (REACH - 1) + text).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = len(points) - REACH + 1
    before = np.zeros(n, np.uint64)
    for i in range(REACH - 1):
        before = (before + points[i:i + n] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return (before >> np.uint64(POINT_BITS + 1) << np.uint64(POINT_BITS) | points[REACH - 1:]).view(np.int64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def count_characters(docs: DataFrame) -> DataFrame:
    """How often each n-gram of real characters occurs in all texts: key, n and before, the hash of all but its last one."""
    def run(batches):
        keys, counts, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0
        for text in (t.as_py() for batch in batches for t in batch.column(0)):
            if text:
                waiting.append(character_keys(text))
                size += len(waiting[-1])
            if size > 2 * PENDING:
                more = np.unique(np.concatenate(waiting), return_counts=True)
                keys, counts = summed(np.concatenate([keys, more[0]]), np.concatenate([counts, more[1]]))
                waiting, size = [], 0
                if len(keys) > MOST_COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])
                    keys, counts = keys[:0], counts[:0]
        if waiting:
            more = np.unique(np.concatenate(waiting), return_counts=True)
            keys, counts = summed(np.concatenate([keys, more[0]]), np.concatenate([counts, more[1]]))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    return docs.select("text").mapInArrow(run, "key long, n long").withColumn("before", F.shiftright("key", POINT_BITS)) \
        .repartition("before").groupBy("before", "key").agg(F.sum("n").alias("n"))


def discount(n: Column, off: np.ndarray) -> Column:
    """What is taken off a count."""
    return F.when(n >= 3, float(off[3])).when(n == 2, float(off[2])).when(n == 1, float(off[1])).otherwise(0.0)


def fewest_of_frequent(counted: DataFrame) -> int:
    """The power of two from which on n-grams are frequent, so that at most FREQUENT are; 1 if all are."""
    sizes = {r.power: r.n for r in counted.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("n")).collect()}
    return 1 << next(p for p in range(65) if sum(n for power, n in sizes.items() if power >= p) <= FREQUENT)


def point_shares(counted: DataFrame, table: np.ndarray) -> np.ndarray:
    """How large a part of its class each code point makes up, by the different beginnings that it follows.

    At most one count for each Unicode character reaches the driver.
    """
    points = counted.groupBy(F.col("key").bitwiseAND((1 << POINT_BITS) - 1).alias("point")).agg(F.count("*").alias("n")).toArrow()
    at, n = points["point"].to_numpy(), points["n"].to_numpy()
    classes = table[np.minimum(at, 0x3000)]
    shares = np.zeros(0x110000, np.float32)
    shares[at] = n / np.bincount(classes, n, minlength=1 << BITS)[classes]
    return shares


def scored(batches: Iterator[pa.RecordBatch], model: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    """The n-grams of each text that ``model`` does not hold, and one row with the text's sums over all others.

    A batch has text_key and text. Rows are sent on every PENDING n-grams, however long the texts are together.
    """
    guesses, shares, off, known, n, n_before, held = model
    table, parts, size = class_table(), [], 0

    def sent():
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                          ["text_key", "key", "own", "own_before", "guess", "log_sum", "class_sum"])

    for text_key, text in ((k.as_py(), t.as_py()) for batch in batches for k, t in zip(batch.column(0), batch.column(1))):
        if not text:
            continue
        keys = character_keys(text)
        order = np.argsort(keys)
        first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        own = np.diff(np.append(first, len(keys)))
        example = order[first]
        keys = keys[example]
        start = np.flatnonzero(np.concatenate([[True], np.diff(keys >> POINT_BITS) != 0]))
        own_before = np.repeat(np.add.reduceat(own, start), np.diff(np.append(start, len(keys))))
        log_classes = guesses[ngram_keys(text, table)]
        guess = np.exp(log_classes[example]) * shares[keys & ((1 << POINT_BITS) - 1)]
        at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
        here = known[at] == keys if len(known) else np.zeros(len(keys), bool)
        at = at[here]
        others, total = n[at] - own[here], n_before[at] - own_before[here]
        taken = off[np.minimum(others, 3)]
        left = np.minimum(held[at] - off[np.minimum(n[at], 3)] + taken, total)
        chance = np.where(total > 0, (others - taken + left * guess[here]) / np.maximum(total, 1), guess[here])
        rare = ~here
        # The sum over frequent n-grams has a negative key, which no n-gram has.
        parts.append((np.full(1 + rare.sum(), text_key), np.append(keys[rare], -1 - abs(text_key >> 1)), np.append(own[rare], own[here].sum()),
                      np.append(own_before[rare], 0), np.append(guess[rare], 0.0), np.append(np.zeros(rare.sum()), (own[here] * np.log(np.maximum(chance, LEAST_CHANCE))).sum()),
                      np.append(np.zeros(rare.sum()), log_classes.sum())))
        size += len(parts[-1][0])
        if size > PENDING:
            yield sent()
            parts, size = [], 0
    if parts:
        yield sent()


def log_perplexities(docs: DataFrame) -> DataFrame:
    """Each distinct text that is not empty: text_key, its xxhash64, log_perplexity, and class_log_perplexity by the classes alone."""
    context = docs.sparkSession.sparkContext
    counted = count_characters(docs).checkpoint()
    off = discounts(*counted.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
    same = Window.partitionBy("before")  # one row for each character that follows, so never many
    counted = counted.select("key", "n", F.sum("n").over(same).alias("n_before"), F.sum(discount(F.col("n"), off)).over(same).alias("held")).checkpoint()
    fewest = fewest_of_frequent(counted)
    frequent = counted.where(F.col("n") >= fewest).toArrow().sort_by("key")
    model = context.broadcast((log_guesses(train(docs)), point_shares(counted, class_table()), off, *(frequent[c].to_numpy() for c in ("key", "n", "n_before", "held"))))

    def run(batches):
        return scored(batches, model.value)

    found = docs.select(F.xxhash64("text").alias("text_key"), "text") \
        .mapInArrow(run, "text_key long, key long, own long, own_before long, guess double, log_sum double, class_sum double")
    if fewest > 1:
        others, total = F.col("n") - F.col("own"), F.col("n_before") - F.col("own_before")
        taken = discount(others, off)
        left = F.least(F.col("held") - discount(F.col("n"), off) + taken, total)
        chance = F.when(total > 0, (others - taken + left * F.col("guess")) / total).otherwise(F.col("guess"))
        found = found.join(counted.where(F.col("n") < fewest), "key", "left") \
            .withColumn("log_sum", F.when(F.col("key") < 0, F.col("log_sum")).otherwise(F.col("own") * F.log(F.greatest(chance, F.lit(LEAST_CHANCE)))))
    # Copies of a text add to both sums alike.
    return found.groupBy("text_key").agg((-F.sum("log_sum") / F.sum("own")).alias("log_perplexity"),
                                         (-F.sum("class_sum") / F.sum("own")).alias("class_log_perplexity"))


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of WINDOW words that the text holds twice or more."""
    if len(words) <= WINDOW:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(ids) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (ids[i:i + n] ^ (ids[i:i + n] >> np.uint64(29)))
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    starts = np.zeros(len(ids) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(starts, twice, 1)
    np.add.at(starts, twice + WINDOW, -1)
    return int((np.cumsum(starts) > 0).sum())


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - int(of[list(WHITE_SPACE)].sum()), int(of[list(SYMBOLS)].sum()),
            len(lines) - len(set(lines)), repeated_words(words))


COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def measure(texts: DataFrame) -> DataFrame:
    """Counts and log perplexities, by characters and by classes, of each distinct text that is not empty.

    ``texts`` has text and two hashes of it, text_key (xxhash64) and digest, which stand for it in the result.
    """
    def row(text):
        n_words, *rest, n_repeated = measures(text)
        return n_words, *rest, n_repeated, n_words < FEWEST_WORDS or 100 * n_repeated > MOST_REPEATED * n_words

    texts = texts.where("text != ''")
    counts = add_columns(texts, ["text"], COUNTS, lambda: row).drop("text").distinct()
    return counts.join(log_perplexities(texts), "text_key", "left")


def judge(docs: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Add each text's counts, whether they break a base rule, its log perplexities, and kept.

    A document is kept if no base rule is broken and both perplexities lie in the language's bands.
    A band reaches ``width`` quartile distances to both sides of the median of
    the language's documents that pass the base rules, and further for short
    texts, whose mean varies more. Documents without a language share their bands.
    A null or empty text has zero counts, fails the base rules and has a null perplexity.
    Every input row is kept, and so is every column that has no added one's name.
    """
    checkpoint_root(docs.sparkSession)
    keys, counts = ["text_key", "digest"], [c.split()[0] for c in COUNTS.split(", ")]
    others = [quoted(c) for c in docs.columns if c not in (*counts, *MEASURES, "kept")]
    keyed = docs.select(F.struct(*others).alias("doc"), F.col("lang").alias("band"), "text",
                        F.xxhash64("text").alias("text_key"), F.unhex(F.md5("text")).alias("digest"))
    known = measure(keyed.select("text", *keys)).checkpoint()
    quartiles = keyed.select("band", *keys).join(known.where("not base_failed"), keys).groupBy(F.col("band").alias("of")).agg(
        *(F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(f"band_{m}") for m in MEASURES))
    within = F.lit(True)
    for m in MEASURES:
        low, middle, high = (F.col(f"band_{m}")[i] for i in range(3))
        reach = width * F.greatest(high - low, F.lit(0.01)) * F.sqrt(1 + SHORT_TEXT / F.greatest("word_chars", F.lit(1)))
        within &= F.abs(F.col(m) - middle) <= reach
    # One row a language: far below any table that could not be broadcast.
    judged = keyed.drop("text").join(known, keys, "left").join(F.broadcast(quartiles), F.col("band").eqNullSafe(F.col("of")), "left")
    return judged.select("doc.*", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts[:-1]), F.coalesce("base_failed", F.lit(True)).alias("base_failed"),
                         *MEASURES, F.coalesce(~F.col("base_failed") & within, F.lit(False)).alias("kept"))
