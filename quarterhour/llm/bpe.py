"""Byte-pair encoding and decoding of text columns with the vocabulary of a ``tokenizers`` JSON file.

Supported files hold a BPE model on bytes whose words end in a suffix, a normaliser of NFC,
white space and lower case, and a split pattern.  The distinct new words of a batch lie in
one flat array of symbols; each round finds the lowest-ranked pair of every word by binary
search over the sorted pair keys and merges it.  Encoded strings are remembered between
batches, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from quarterhour.llm.tokens import configure_batches, pieces
from quarterhour.tables import read_table

#: Most strings whose ids a worker remembers; beyond it the memory starts afresh.
REMEMBERED_STRINGS = 600_000

#: Control characters at which Python splits strings although they are no white space.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_SPACES = regex.compile(r"\s+")

_SHIFT = np.int64(1 << 20)
_NO_RANK = np.iinfo(np.int64).max


def _byte_chars() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class BpeVocabulary:
    """Tokens, merges and text rules of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            text = f.read()
        spec = json.loads(text)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self.key = hashlib.sha256(text.encode()).hexdigest()
        self.pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                            if p["type"] == "Split")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, number in [*vocab.items(), *self.special.items()]:
            self.tokens[number] = token
        chars = _byte_chars()
        self.inner = np.array([vocab[c] for c in chars], dtype=np.int64)
        self.final = np.array([vocab[c + suffix] for c in chars], dtype=np.int64)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], dtype=np.int64)
        keys = pairs[:, 0] * _SHIFT + pairs[:, 1]
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks, self.made = keys[order], order, pairs[:, 2]
        first_use = np.full(size, len(pairs), dtype=np.int64)
        np.minimum.at(first_use, pairs[:, :2].ravel(), np.repeat(np.arange(len(pairs)), 2))
        #: Merges whose result takes part in later merges only, so that all their places can merge at once.
        self.at_once = first_use[self.made] > np.arange(len(pairs))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * _SHIFT + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` in a row, and the number of tokens of each."""
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[data[ends]]
        word = np.repeat(np.arange(len(words)), sizes)
        done_symbols, done_words = [], []
        ranks = np.full(len(symbols), _NO_RANK)
        changed = np.arange(len(symbols))
        while len(symbols):
            changed = changed[changed < len(symbols) - 1]
            ranks[changed] = np.where(word[changed + 1] == word[changed],
                                      self._rank(symbols[changed], symbols[changed + 1]), _NO_RANK)
            ranks[-1] = _NO_RANK
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            finished = lowest == _NO_RANK
            done_symbols.append(symbols[finished])
            done_words.append(word[finished])
            symbols, word, ranks, lowest = (x[~finished] for x in (symbols, word, ranks, lowest))
            if not len(symbols):
                break
            places = np.flatnonzero(ranks == lowest)
            new_run = np.diff(places, prepend=-2) != 1
            run_start = places[new_run][np.cumsum(new_run) - 1]
            first_in_word = np.diff(word[places], prepend=-1) != 0
            places = places[((places - run_start) % 2 == 0) & (self.at_once[ranks[places]] | first_in_word)]
            symbols[places] = self.made[ranks[places]]
            stay = np.ones(len(symbols), dtype=bool)
            stay[places + 1] = False
            stale = np.zeros(len(symbols), dtype=bool)
            stale[places] = True
            stale[np.maximum(places - 1, 0)] = True
            symbols, word, ranks = symbols[stay], word[stay], ranks[stay]
            changed = np.flatnonzero(stale[stay])
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


class _Memory:
    """Ids of strings between white space that were encoded before, in flat arrays."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.vocabulary = vocabulary
        self.find_words = regex.compile(vocabulary.pattern).findall
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or "(?!)")
        self.forget()

    def forget(self) -> None:
        self.index = {token: i for i, token in enumerate(self.vocabulary.special)}
        self.ids = np.array(list(self.vocabulary.special.values()), dtype=np.int32)
        self.first = np.arange(len(self.ids) + 1)

    def strings(self, text: str) -> list[str]:
        """The strings between white space, in lower case; a special token is a string of its own."""
        if "<" not in text:
            return self._plain(text)
        out, at = [], 0
        for m in self.special.finditer(text):
            out += [*self._plain(text[at:m.start()]), m.group()]
            at = m.end()
        return out + self._plain(text[at:])

    def _plain(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower().split() if not _SEPARATORS.search(text) else _SPACES.split(text.lower())

    def words(self, string: str) -> list[str]:
        """The words of a string; one of letters, with at most one mark after them, needs no pattern."""
        if string.isalpha():
            return [string]
        if string[-1] in ".,;:!?" and string[:-1].isalpha():
            return [string[:-1], string[-1]]
        return self.find_words(string)

    def learn(self, strings: list[str]) -> None:
        split = [self.words(s) for s in strings]
        words = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        ids, sizes = self.vocabulary.merge([w.encode() for w in words])
        counts = np.array([len(ws) for ws in split])
        at = np.fromiter(map(words.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        ids, ends = _gather(ids, np.cumsum(sizes) - sizes, sizes, at)
        self.index.update(zip(strings, range(len(self.index), len(self.index) + len(strings))))
        self.first = np.concatenate([self.first, self.first[-1] + ends[np.cumsum(counts)]])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each."""
        split = [self.strings(t) for t in texts]
        if len(self.index) > REMEMBERED_STRINGS:
            self.forget()
        new = list(set(chain.from_iterable(split)).difference(self.index))
        if new:
            self.learn(new)
        counts = np.array([len(strings) for strings in split])
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        ids, ends = _gather(self.ids, self.first[:-1], np.diff(self.first), at)
        return ids, np.diff(ends[np.cumsum(counts)], prepend=0)


def _gather(ids: np.ndarray, first: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the entries ``at`` in a row, and where each entry starts, with the total at the end."""
    taken = sizes[at]
    ends = np.concatenate([[0], np.cumsum(taken)])
    return ids[np.arange(ends[-1]) + np.repeat(first[at] - ends[:-1], taken)], ends


_memories: dict[str, _Memory] = {}


def encode(text: Column, vocabulary: BpeVocabulary) -> Column:
    """Token ids of a text column; null and empty texts give an empty array."""

    def ids_of(texts: pa.Array) -> pa.Array:
        memory = _memories.get(vocabulary.key) or _memories.setdefault(vocabulary.key, _Memory(vocabulary))
        parts = [memory.encode(p.fill_null("").to_pylist()) for p in pieces(texts)]
        ids = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.int32)
        ends = np.cumsum(np.concatenate([p[1] for p in parts])) if parts else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int32()))

    return F.arrow_udf(ids_of, ArrayType(IntegerType()))(text)


def decode(ids: Column, vocabulary: BpeVocabulary) -> Column:
    """The tokens of an id column joined by spaces, which is how a file without a decoder reads them back."""
    tokens = vocabulary.tokens

    def text_of(lists: pa.Array) -> pa.Array:
        words = pa.array(tokens, pa.string()).take(lists.flatten())
        sizes = pc.list_value_length(lists).fill_null(0)
        at = pa.array(np.concatenate([[0], np.cumsum(np.asarray(sizes))]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(at, words), " ")

    return F.arrow_udf(text_of, StringType())(ids)


def encode_documents(docs: DataFrame, vocabulary: BpeVocabulary, text: str = "text") -> DataFrame:
    """``docs`` with columns ``ids`` and ``decoded``; columns already so named are replaced."""
    configure_batches(docs.sparkSession)
    return (docs.withColumn("ids", encode(F.col(text), vocabulary))
            .withColumn("decoded", decode(F.col("ids"), vocabulary)))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the decoded text.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the environment variable
    ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_documents(docs, BpeVocabulary(os.path.join(folder, "word_bpe_49k.json")))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
