"""BPE with word ends, encoded by one walk over the trie of distinct words.

The last token of a prefix's encoding decides how the encoding goes on, so the trie of
all distinct words is walked depth first and each prefix gets its last token once,
however many words share it. A token may follow another if merging the two texts
anew would leave them apart.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import unicodedata

import regex
from pyspark.sql import DataFrame

from cdmlake.llm.rows import add_columns

END = "\0"  # stands for the word-end suffix; no byte is written as this character
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
ASCII_WORDS = re.compile(rf"{CONTRACTIONS}|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
WORDS = regex.compile(rf"{CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^\p{{White_Space}}\p{{L}}\p{{N}}]+")
TRIE_TEXTS = 5_000  # texts whose new words make one trie
MOST_WORDS = 250_000  # distinct words whose encodings a task holds at a time


def byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte: its own where it has one, else the next free above 255."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Encoder:
    """Encodes words by the vocabulary and merges of a tokenizer file."""

    def __init__(self, tokenizer: str) -> None:
        file = json.loads(tokenizer)
        suffix = file["model"]["end_of_word_suffix"]
        inner = lambda t: t.removesuffix(suffix) + END if t.endswith(suffix) else t
        self.ids = {inner(t): i for t, i in file["model"]["vocab"].items()}
        self.names = {inner(t): t for t in file["model"]["vocab"]}
        self.rank, self.made_of = {}, {}
        for rank, (left, right) in enumerate(file["model"]["merges"]):
            left, right = inner(left), inner(right)
            self.rank[left, right] = rank
            self.made_of[left + right] = (left, right, rank)
        lengths: dict[str, set[int]] = {}
        for token in self.ids:
            if len(token) > 2:
                lengths.setdefault(token[-3:], {1, 2}).add(len(token))
        # Lengths, longest first, of the tokens that end with three given characters.
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.bytes = byte_characters()
        self.edges: tuple[dict, dict] = ({}, {})
        self.adjacent: dict[tuple[str, str], bool] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces at one side of a token while it is merged, each with the rank of the merge that ends it."""
        known = self.edges[side]
        if token not in known:
            pieces, piece, until = [], token, math.inf
            while piece:
                pieces.append((piece, until))
                parts = self.made_of.get(piece)
                piece, until = (parts[side], parts[2]) if parts else ("", 0)
            known[token] = pieces[::-1]
        return known[token]

    def apart(self, left: str, right: str) -> bool:
        """Whether two tokens stay two when their joined text is encoded."""
        key = (left, right)
        known = self.adjacent.get(key)
        if known is None:
            ends, starts, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
            while True:
                (a, a_until), (b, b_until) = ends[i], starts[j]
                merge = self.rank.get((a, b), math.inf)
                # Of two merges of one rank the one further left comes first.
                if merge < a_until and merge <= b_until and merge < math.inf:
                    self.adjacent[key] = False
                    break
                if a_until == b_until == math.inf:
                    self.adjacent[key] = True
                    break
                if a_until <= b_until:
                    i += 1
                else:
                    j += 1
            known = self.adjacent[key]
        return known

    def last_token(self, text: str, symbols: int, last: list[str]) -> str:
        """The last token of a prefix, given those of all shorter ones; ``text`` may close with END."""
        size = len(text)
        for length in self.lengths.get(text[-3:], (2, 1)):
            start = size - length
            if 0 <= start < symbols and (token := text[start:]) in self.ids and (not start or self.apart(last[start], token)):
                return token
        raise ValueError(f"the vocabulary has no token for the end of {text!r}")

    def encode(self, words: set[str]) -> dict[str, tuple[str, str]]:
        """The ids and tokens of each word, joined by spaces.

        Sorted words are the trie in depth-first order: ``last`` holds the states on
        the path to the current node, and what a word shares with the one before stays.
        """
        spelled = sorted((w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.bytes), w) for w in words)
        found, path, last = {}, "", [""]
        for text, word in spelled:
            shared = 0
            for a, b in zip(path, text):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(len(last), len(text)):
                last.append(self.last_token(text[:end], end, last))
            path = text[:len(last) - 1]
            tokens, left = [self.last_token(text + END, len(text), last)], len(text)
            left -= len(tokens[0]) - 1
            while left:
                tokens.append(last[left])
                left -= len(last[left])
            tokens.reverse()
            found[word] = " ".join(str(self.ids[t]) for t in tokens), " ".join(self.names[t] for t in tokens)
        return found


def split_words(text: str) -> list[str]:
    """Lower-cased words, digits and runs of other characters; white space is dropped."""
    if text.isascii():
        return ASCII_WORDS.findall(text.lower())
    # Each character is lower-cased on its own, so a sigma has one form wherever it stands.
    return WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add n_tokens, ids and decoded: the ids joined by spaces, and the text they decode to.

    ``tokenizer`` is the content of a tokenizer file. Special tokens written out in a text
    count as such. A null text is encoded as an empty one: no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def start():
        encoder, known = Encoder(shared.value), {}
        special = re.compile("(" + "|".join(map(re.escape, encoder.special)) + ")") if encoder.special else None
        given = {name: (str(i), name) for name, i in encoder.special.items()}

        def split(text):
            if special and special.search(text):
                return [w for part in special.split(text) for w in ([part] if part in given else split_words(part))]
            return split_words(text)

        def encoded(texts):
            for first in range(0, len(texts), TRIE_TEXTS):
                split_texts = [split(t or "") for t in texts[first:first + TRIE_TEXTS]]
                if len(known) > MOST_WORDS:
                    known.clear()
                known.update(given)
                known.update(encoder.encode({w for words in split_texts for w in words if w not in known}))
                for words in split_texts:
                    pairs = [known[w] for w in words]
                    ids = " ".join([p[0] for p in pairs])
                    yield ids.count(" ") + 1 if ids else 0, ids, " ".join([p[1] for p in pairs])

        return lambda texts: list(encoded(texts))

    return add_columns(docs, ["text"], "n_tokens long, ids string, decoded string", start, whole_batches=True)
