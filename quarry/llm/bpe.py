"""Byte-pair encoding and decoding of whole texts by "speculate and verify".

A word's tokens are first guessed by greedy longest match. The guess is the encoding if
each two neighbours are compatible: while both tokens are being built by merges, no
earlier merge would join them. All neighbours of a batch are tested at once with NumPy;
only the words that fail go through the merges one by one. Results per word are kept in
the worker.

Reads the JSON files of the ``tokenizers`` library for models like word_bpe_49k.json:
NFC, lower case, white space dropped, a split pattern, byte-level symbols, a word-end suffix.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from quarry.llm.storage import read_documents
from quarry.llm.words import small_batches

#: Unicode's White_Space, which is what the tokenizer files mean by \s.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: str.split() also cuts at these four.
SEPARATORS = re.compile("[\x1c-\x1f]")
NEVER = np.int64(1 << 40)
#: Memory for words that a task has met since it last forgot the ones before, and what one takes besides its letters.
KNOWN_BYTES = 16 << 20
WORD_BYTES = 200
#: Text that is encoded at once, which takes some 20 times its memory.
BLOCK_BYTES = 1 << 20
#: Longer words are merged with a queue, whose time doesn't grow with the square of the length.
SHORT = 64
NO_MERGE = (1 << 40, 0)


def byte_symbols() -> str:
    """The printable character that stands for each byte: itself, or for others the next from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))


def token_names(spec: dict) -> list[str]:
    """The text of each token id of a tokenizer file."""
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [names.get(i, "") for i in range(max(names) + 1)]


def decode(ids: bytes, names: list[str]) -> str:
    """The tokens with a space between each two, as these files have no decoder of their own."""
    return " ".join(map(names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def parts(text: str) -> Iterator[str]:
    """A long text in parts of about BLOCK_BYTES letters that end before a space, where no token goes on."""
    start = 0
    while (stop := text.find(" ", start + BLOCK_BYTES)) >= 0:
        yield text[start:stop]
        start = stop
    yield text[start:]


class Memory:
    """Results by word. Words that are not met again for a while are forgotten."""

    def __init__(self):
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def unknown(self, words: set[str]) -> list[str]:
        """Those of ``words`` that need to be worked out; the others are in ``recent`` from now on."""
        if self.size > KNOWN_BYTES:
            self.older, self.recent, self.size = self.recent, {}, 0
        words = words - self.recent.keys()
        for word in words & self.older.keys():
            self.recent[word] = self.older[word]
        self.size += sum(len(w) + WORD_BYTES for w in words)
        return list(words - self.older.keys())


class WordBpe:
    """A tokenizer read from its JSON text. Encodes words; remembers what it encoded."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        pattern = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", SPACE)).findall
        self.spaces = re.compile(f"[{SPACE}]+")
        self.symbols = str.maketrans({chr(b): c for b, c in enumerate(byte_symbols())})
        self.longest = max(len(t) for t in self.vocab if not t.endswith(self.end))
        self.longest_end = max(len(t) for t in self.vocab if t.endswith(self.end)) - len(self.end)
        self.names = token_names(spec)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self._learn_origins()
        self.forget()

    def forget(self) -> None:
        self.chunks, self.words = Memory(), Memory()

    def _learn_origins(self) -> None:
        """How merging builds each token: its two parts and the rank of the merge; -1 for single symbols."""
        size = len(self.names)
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank = np.full(size, -1, np.int64)
        self.sound = np.zeros(size, bool)
        for token, i in self.vocab.items():
            word = token.removesuffix(self.end) if len(token) > len(self.end) else token
            made, last = self._merge(word, word != token)
            self.sound[i] = made == [i]
            if last and made == [i]:
                self.left[i], self.right[i], self.rank[i] = last
        both = (self.rank[self.left] < self.rank) & (self.rank[self.right] < self.rank)
        self.sound &= (self.rank < 0) | both
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([rank for rank, _ in self.merges.values()], np.int64)[order]

    def _merge(self, word: str, ends: bool = True) -> tuple[list[int], tuple[int, int, int] | None]:
        """Tokens of a word of symbols by exact merging, lowest rank first and then leftmost; and the last merge."""
        ids = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end * ends]]
        return self._merge_short(ids) if len(ids) <= SHORT else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> tuple[list[int], tuple[int, int, int] | None]:
        merges, last = self.merges, None
        options = [merges.get(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while options and (best := min(options)) is not NO_MERGE:
            k = options.index(best)
            last = (ids[k], ids[k + 1], best[0])
            ids[k:k + 2] = [best[1]]
            del options[k]
            if k:
                options[k - 1] = merges.get((ids[k - 1], ids[k]), NO_MERGE)
            if k < len(options):
                options[k] = merges.get((ids[k], ids[k + 1]), NO_MERGE)
        return ids, last

    def _merge_long(self, ids: list[int]) -> tuple[list[int], tuple[int, int, int] | None]:
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*self.merges[pair], k, *pair) for k, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(queue)
        last = None
        while queue:
            rank, made, k, a, b = heapq.heappop(queue)
            n = after[k]
            if ids[k] != a or n >= len(ids) or ids[n] != b:
                continue
            ids[k], ids[n], after[k], last = made, -1, after[n], (a, b, rank)
            if after[k] < len(ids):
                before[after[k]] = k
            for i in (before[k], k):
                if i >= 0 and after[i] < len(ids) and (pair := (ids[i], ids[after[i]])) in self.merges:
                    heapq.heappush(queue, (*self.merges[pair], i, *pair))
        return [i for i in ids if i >= 0], last

    def _guess(self, word: str) -> list[int]:
        """Tokens of a word of symbols by greedy longest match."""
        vocab, start, size, found = self.vocab, 0, len(word), []
        while True:
            if size - start <= self.longest_end and (token := vocab.get(word[start:] + self.end)) is not None:
                found.append(token)
                return found
            stop = min(start + self.longest, size - 1)
            while (token := vocab.get(word[start:stop])) is None:
                stop -= 1
            found.append(token)
            start = stop

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether merging leaves them side by side.

        Goes back in time from the finished tokens: the one made last is taken apart,
        and the parts at the border are looked up as a merge. That merge would have come
        first if its rank is below that of the merges that used the two parts.
        """
        size, a, b = len(self.names), a.copy(), b.copy()
        fits = self.sound[a] & self.sound[b]
        used_a, used_b = np.full(len(a), NEVER), np.full(len(b), NEVER)
        open_ = np.flatnonzero(fits)
        while len(open_):
            x, y = a[open_], b[open_]
            at = np.minimum(np.searchsorted(self.pair_keys, x * size + y), len(self.pair_keys) - 1)
            joins = np.where(self.pair_keys[at] == x * size + y, self.pair_ranks[at], NEVER)
            clash = (joins < used_a[open_]) & (joins <= used_b[open_])
            fits[open_[clash]] = False
            first, second = self.rank[x], self.rank[y]
            go_on = ~clash & ((first >= 0) | (second >= 0))
            undo_a = go_on & (first > second)
            undo_b = go_on & ~undo_a
            i, j = open_[undo_a], open_[undo_b]
            used_a[i], a[i] = first[undo_a], self.right[x[undo_a]]
            used_b[j], b[j] = second[undo_b], self.left[y[undo_b]]
            open_ = open_[go_on]
        return fits

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of each word of symbols."""
        guesses = [self._guess(w) for w in words]
        counts = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((i for g in guesses for i in g), np.int64, int(counts.sum()))
        owner = np.repeat(np.arange(len(words)), counts)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inner] * len(self.names) + flat[inner + 1], return_inverse=True)
        fits = self.compatible(pairs // len(self.names), pairs % len(self.names))[which]
        wrong = np.union1d(owner[inner[~fits]], owner[~self.sound[flat]])
        for k in wrong.tolist():
            guesses[k] = self._merge(words[k])[0]
        return guesses

    def normalise(self, chunk: str) -> str:
        if chunk.isascii():
            return chunk.lower()
        chunk = unicodedata.normalize("NFC", chunk)
        return "".join(map(str.lower, chunk)) if "Σ" in chunk else chunk.lower()

    def _chunks(self, text: str) -> list[str]:
        """The text between white space; special tokens stand alone."""
        if "<" in text and len(parts := self.cut_special.split(text)) > 1:
            return [c for p in parts for c in ([p] if p in self.special else self._chunks(p))]
        return [c for c in self.spaces.split(text) if c] if SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        return [b"".join(self._encode([part])[0] for part in parts(t)) if len(t) > BLOCK_BYTES else ids
                for t, ids in zip(texts, self._encode([t if len(t) <= BLOCK_BYTES else "" for t in texts]))]

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = [self._chunks(t) for t in texts]
        fresh = self.chunks.unknown(set().union(*split))
        pieces = [[p.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.symbols)
                   for p in self.pieces(self.normalise(c))] for c in fresh]
        words = self.words.unknown({p for ps in pieces for p in ps})
        known = self.words.recent
        if words:
            known |= {w: np.array(t, "<u4").tobytes() for w, t in zip(words, self.encode_words(words))}
        found = self.chunks.recent
        found |= {chunk: b"".join(map(known.__getitem__, ps)) for chunk, ps in zip(fresh, pieces)}
        found |= {token: np.array([i], "<u4").tobytes() for token, i in self.special.items()}
        return [b"".join(map(found.__getitem__, chunks)) for chunks in split]


_loaded: dict[int, WordBpe] = {}


def _tokenizer(source) -> WordBpe:
    """One tokenizer for each worker and broadcast."""
    if source.value["id"] not in _loaded:
        _loaded.clear()
        _loaded[source.value["id"]] = WordBpe(source.value["json"])
    return _loaded[source.value["id"]]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _share(spark: SparkSession, path: str):
    with open(path, encoding="utf-8") as file:
        source = file.read()
    return spark.sparkContext.broadcast({"id": hash(source), "json": source})


def encode_documents(docs: DataFrame, path: str | None = None, keep: Sequence[str] = (), decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of each document: its tokens as little-endian unsigned 32-bit integers.

    Whole texts are encoded, without truncation or added special tokens; special tokens
    written in a text count as such. NULL and empty texts give no ids. Rows that repeat
    are encoded each. The columns named in ``keep`` stay, and with ``decoded`` there is a
    column of that name with the text of the ids. ``path`` is the tokenizer file, by default
    tokenizer_file().
    """
    source = _share(docs.sparkSession, path or tokenizer_file())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(source)
        try:
            for batch in small_batches(batches, "text", BLOCK_BYTES):
                ids = tokenizer.encode([t or "" for t in batch.column("text").to_pylist()])
                found = [*(batch.column(c) for c in kept), pa.array(ids, pa.binary())]
                if decoded:
                    found.append(pa.array([decode(i, tokenizer.names) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(found, names)
        finally:
            tokenizer.forget()  # the worker may go on with other jobs

    kept = ["doc_id", *keep]
    schema = StructType([*(docs.schema[c] for c in kept), StructField("ids", BinaryType())])
    if decoded:
        schema = schema.add("decoded", "string")
    names = schema.names
    return docs.select(*kept, "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of its ``ids``; NULL for NULL."""
    source = _share(encoded.sparkSession, path or tokenizer_file())

    def add_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = token_names(json.loads(source.value["json"]))
        for batch in small_batches(batches, "ids", BLOCK_BYTES):
            texts = [None if ids is None else decode(ids, names) for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(add_text, StructType([*encoded.schema, StructField("decoded", StringType())]))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text decoded from them."""
    return encode_documents(read_documents(spark, data_dir), decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
