"""Byte-pair encoding of texts with a published vocabulary, and decoding.

The vocabulary file is the JSON of a ``BPE`` model with a word-end suffix whose
texts are normalised (NFC, lower case), split by a pattern and spelled in the
byte alphabet. It is read once on the driver and sent to the executors; its
size doesn't depend on the data.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters that the normalisation turns into a space.
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# Python's own split takes these for white space too, the normalisation doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"

# Encoded words a Python worker remembers; it forgets those unused for longest.
# Longer ones are encoded anew each time, so the memory that all take is bounded.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 64
# Bytes of text, or tokens, that are worked on at once.
PORTION = 4_000_000


def byte_alphabet() -> list[str]:
    """A printable character for each byte: itself where it prints in Latin-1,
    and characters from U+0100 on, in order, for the others."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


def in_portions(work: Callable[[pa.Array], pa.Array], values: pa.Array, lengths: pa.Array) -> pa.Array:
    """Applies ``work`` to slices whose lengths add up to about PORTION each."""
    parts = np.cumsum(lengths.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // PORTION
    starts = np.unique(parts, return_index=True)[1].tolist() or [0]
    return pa.concat_arrays([work(values[i:j]) for i, j in zip(starts, [*starts[1:], len(values)])])


class BytePairs:
    """Turns texts into token ids and back."""

    def __init__(self, definition: str):
        definition = json.loads(definition)
        model = definition["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        # For each left neighbour the ranks of its pairs, and the symbol that a rank makes.
        # The last one stays empty: it is that of symbol -1, which is joined already.
        self.ranks: list[dict[int, int]] = [{} for _ in range(max(ids.values()) + 2)]
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[ids[left]][ids[right]] = rank
        self.merged = [ids[left + right] for left, right in model["merges"]]
        self.first = [ids[c] for c in byte_alphabet()]
        self.last = [ids[c + suffix] for c in byte_alphabet()]
        special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        # Special tokens are pieces after a space, which no other piece holds.
        self.special = {" " + content: i for content, i in special.items()}
        strings = {i: s for s, i in [*ids.items(), *special.items()]}
        self.strings = pa.array(map(strings.get, range(max(strings) + 1)), pa.string())
        split = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.apart = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        # Words recur with other punctuation around them, so both are remembered.
        self.short_word = lru_cache(REMEMBERED_WORDS)(self.merge_short)
        self.short_piece = lru_cache(REMEMBERED_WORDS)(self.encode_piece)

    def merge_short(self, word: str) -> bytes:
        """Joins the neighbours with the best rank until no pair has one."""
        data, all_ranks, merged = word.encode(), self.ranks, self.merged
        none = len(merged)
        symbols = [self.first[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        ranks = [all_ranks[left].get(right, none) for left, right in zip(symbols, symbols[1:])]
        ranks.append(none)
        while (rank := min(ranks)) < none:
            i = ranks.index(rank)
            symbols[i] = symbol = merged[rank]
            del symbols[i + 1], ranks[i]
            if i:
                ranks[i - 1] = all_ranks[symbols[i - 1]].get(symbol, none)
            if i + 1 < len(symbols):
                ranks[i] = all_ranks[symbol].get(symbols[i + 1], none)
        return array("i", symbols).tobytes()

    def merge(self, word: str) -> bytes:
        """The same for words of any length, without a search for each pair.

        Symbols form a doubly linked list. The queue holds ranks and places in
        one number; an entry is skipped if its place has another pair by now.
        """
        data = word.encode()
        n, ranks = len(data), self.ranks
        symbols = [self.first[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [rank * n + i for i in range(n - 1) if (rank := ranks[symbols[i]].get(symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j = after[i]
            if j >= n or ranks[symbols[i]].get(symbols[j]) != rank:
                continue
            symbols[i], symbols[j] = self.merged[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks[symbols[i]].get(symbols[k])) is not None:
                    heapq.heappush(queue, rank * n + i)
            if (h := before[i]) >= 0 and (rank := ranks[symbols[h]].get(symbols[i])) is not None:
                heapq.heappush(queue, rank * n + h)
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def word(self, word: str) -> bytes:
        return (self.short_word if len(word) <= REMEMBERED_LENGTH else self.merge)(word)

    def piece(self, text: str) -> bytes:
        return (self.short_piece if len(text) <= REMEMBERED_LENGTH else self.encode_piece)(text)

    def encode_piece(self, text: str) -> bytes:
        """Ids of text without white space, as the bytes of 32-bit integers."""
        if text.isascii() and text.isalpha():
            return self.word(text)
        if text in self.special:
            return array("i", [self.special[text]]).tobytes()
        return b"".join(map(self.word, self.words.findall(text)))

    def pieces(self, text: str) -> list[str]:
        """The normalised text cut at white space and around special tokens."""
        found: list[str] = []
        for k, part in enumerate(self.apart.split(text) if self.apart else [text]):
            if k % 2:
                found.append(" " + part)
            elif part:
                # Sigma is lower-cased alike at the end of a word and within it.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += SPACES.split(part) if any(c in part for c in SEPARATORS) else part.split()
        return found

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; NULL gives no ids."""
        return in_portions(self.encode_portion, texts, pc.binary_length(texts))

    def encode_portion(self, texts: pa.Array) -> pa.Array:
        """Looks up each distinct piece of the texts once."""
        pieces = [self.pieces(text or "") for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
        coded = pa.array(chain.from_iterable(pieces), pa.string()).dictionary_encode()
        known = [self.piece(piece) for piece in coded.dictionary.to_numpy(zero_copy_only=False)]
        starts = np.cumsum([0, *map(len, known)]) // 4
        ids = pa.array(np.frombuffer(b"".join(known), np.int32))
        each = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), ids).take(coded.indices)
        return pa.ListArray.from_arrays(each.offsets.take(pa.array(ends)), each.values)

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """A text for each list of ids; NULL gives an empty text."""
        return in_portions(self.decode_portion, ids, pc.list_value_length(ids))

    def decode_portion(self, ids: pa.Array) -> pa.Array:
        """Vocabulary strings, with a space between as the file names no decoder."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *lengths], dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, self.strings.take(ids.flatten())), " ")

    def encode(self, text: str) -> list[int]:
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()

    def decode(self, ids: list[int]) -> str:
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


@lru_cache(maxsize=2)
def _loaded(definition: str) -> BytePairs:
    return BytePairs(definition)


def _definition(spark: SparkSession, vocabulary: str):
    with open(vocabulary, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(spark: SparkSession, vocabulary: str) -> Callable[[Column | str], Column]:
    """A column function from text to token ids; NULL gives no tokens."""
    shared = _definition(spark, vocabulary)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return _loaded(shared.value).encode_all(texts)

    return token_ids


def decoder(spark: SparkSession, vocabulary: str) -> Callable[[Column | str], Column]:
    """A column function from token ids to text; NULL gives an empty text."""
    shared = _definition(spark, vocabulary)

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return _loaded(shared.value).decode_all(ids)

    return text


def round_trip(spark: SparkSession, vocabulary: str) -> Callable[[Column | str], Column]:
    """A column function from text to its token ids and the text they decode to.

    Where a query uses both, Spark would run ``encoder`` once for the ids and
    again within ``decoder``; this encodes each text once.
    """
    shared = _definition(spark, vocabulary)

    @F.arrow_udf("ids array<int>, decoded string")
    def ids_and_text(texts: pa.Array) -> pa.Array:
        pairs = _loaded(shared.value)
        ids = pairs.encode_all(texts)
        return pa.StructArray.from_arrays([ids, pairs.decode_all(ids)], ["ids", "decoded"])

    return ids_and_text


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokens = documents.select("doc_id", round_trip(spark, vocabulary)("text").alias("tokens"))
    return tokens.select("doc_id", "tokens.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
