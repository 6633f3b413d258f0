"""Pack tokenized documents into sequences of equal length.

Each partition is packed online in bounded space: a fixed number of windows
stays open, and the rest of a document goes to the open window that it fills
best.  When it fits in none, its start tops up the fullest window, which is
emitted, and what remains opens a new one.  So sequences leave a partition
full.  The windows still open at its end travel on with their token ids, and
groups of partitions merge them in the same way; only the last sequence of
each group is padded.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.text import in_chunks
from feedmill.plans.workspace import RunFolder

_PIECE = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)

#: How the tokenizer cuts lower-cased words into parts.
_CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Parts that are cut here: of ASCII and Latin-1 letters.
_LATIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_SPACE, _LETTER, _DIGIT, _SYMBOL, _FOREIGN = range(5)
_ENDINGS_OF_ONE = np.array([ord(c) for c in "stmd"])
_ENDINGS_OF_TWO = np.array([ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])


def _kinds(cuts_latin: bool) -> np.ndarray:
    """What the first 256 characters are; number 256 stands for all others."""
    kinds = np.full(257, _FOREIGN, np.uint8)
    for code in range(256):
        char = chr(code)
        if char.isspace() and not 0x1C <= code <= 0x1F:  # those four are symbols to the tokenizer
            kinds[code] = _SPACE
        elif cuts_latin and _LATIN.fullmatch(char):
            kinds[code] = _LETTER if char.isalpha() else _DIGIT if char.isdigit() else _SYMBOL
    return kinds


_LOWER = np.array([ord(chr(i).lower()) for i in range(256)] + [256], np.uint32)


class Memory:
    """Token ids of recent words, in two generations, which bounds their number."""

    def __init__(self, size: int, encode: Callable[[list[str]], list[bytes]]):
        self.size, self.encode = size, encode
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> list[bytes]:
        """Ids of different words; unknown ones are encoded all at once."""
        if len(self.recent) > self.size:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        unknown = []
        for word in words:
            if word not in recent:
                ids = older.get(word)
                if ids is None:
                    unknown.append(word)
                else:
                    recent[word] = ids
        if unknown:
            recent.update(zip(unknown, self.encode(unknown), strict=True))
        return list(map(recent.__getitem__, words))


class WordEncoder:
    """Token ids of texts as little-endian bytes, with the ids of recent words remembered.

    The tokenizer drops white space, so a text's ids are those of its words
    in a row.  A tokenizer with the pattern ``_CUT`` lower-cases words and encodes
    their parts one by one.  Words of Latin letters are cut here by the same
    pattern, all texts at once, so that ``word``, ``Word`` and ``word,`` share what
    is remembered.  All other words are left to the tokenizer whole.
    """

    def __init__(self, model: str, remembered: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(model)
        self.memory = Memory(remembered, self._encode_new)
        cuts_latin = json.dumps(_CUT) in model
        self.kinds = _kinds(cuts_latin)
        if cuts_latin:
            self.parts = Tokenizer.from_str(model)
            self.parts.normalizer = None
            self.parts.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
            )
            ends = [i for token, i in self.parts.get_vocab().items() if token.endswith("</w>")]
            self.ends = np.zeros(self.parts.get_vocab_size(), bool)
            self.ends[ends] = True

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of lower-cased parts, encoded many at once and separated by their end-of-word tokens."""
        texts = [" ".join(parts[i : i + 1_000]) for i in range(0, len(parts), 1_000)]
        ids = array("I")
        for found in self.parts.encode_batch_fast(texts, add_special_tokens=False):
            ids.extend(found.ids)
        stops = (np.flatnonzero(self.ends[np.frombuffer(ids, np.uint32)]) + 1) * 4
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist(), strict=False)]

    def _encode_new(self, words: list[str]) -> list[bytes]:
        latin = [self.kinds[97] == _LETTER and bool(_LATIN.fullmatch(w)) and "<|" not in w for w in words]
        parts = [w for w, x in zip(words, latin) if x]
        others = [w for w, x in zip(words, latin) if not x]
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False) if others else []
        both = iter(self._encode_parts(parts) if parts else ()), (array("I", x.ids).tobytes() for x in encoded)
        return [next(both[0] if x else both[1]) for x in latin]

    def _cut(self, codes: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
        """The parts of all words among the characters ``codes``, and where each begins."""
        kinds = self.kinds[np.minimum(codes, 256)]
        at = np.flatnonzero(kinds != _SPACE)
        codes, kinds = codes[at], kinds[at]
        begins_word = np.diff(at, prepend=-2) != 1
        foreign = kinds == _FOREIGN
        foreign[:-1] |= (codes[:-1] == ord("<")) & (codes[1:] == ord("|"))  # may begin a special token
        words = np.flatnonzero(begins_word)
        if len(words):
            foreign = np.repeat(np.logical_or.reduceat(foreign, words), np.diff(words, append=len(at)))
        begins = begins_word | ~foreign & ((np.diff(kinds, prepend=_SPACE) != 0) | (kinds == _DIGIT))
        codes = np.where(foreign, codes, _LOWER[np.minimum(codes, 256)])

        # an apostrophe that begins a part takes the letters of a short ending with it
        marks = np.flatnonzero(begins & (codes == ord("'")) & ~foreign)
        after = np.concatenate([codes, [0, 0]])
        inside = np.concatenate([~begins_word, [False, False]])
        one = inside[marks + 1] & np.isin(after[marks + 1], _ENDINGS_OF_ONE)
        two = inside[marks + 1] & inside[marks + 2] & np.isin(after[marks + 1] << 8 | after[marks + 2], _ENDINGS_OF_TWO)
        begins = np.concatenate([begins, [False, False, False]])
        for found, size in ((marks[one], 2), (marks[two], 3)):
            begins[found + 1] = False
            begins[found + size] |= np.append(inside, False)[found + size]
        starts = np.flatnonzero(begins[: len(at)])

        ends = np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000), dtype=np.int32)
        data = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
        offsets = np.append(np.concatenate([np.zeros(1, np.int32), ends])[starts], np.int32(len(data)))
        return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)), at[starts]

    def __call__(self, texts: list[str]) -> list[bytes]:
        parts, places = self._cut(np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32))
        encoded = parts.dictionary_encode()
        ids = self.memory(encoded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        which = encoded.indices.to_numpy()
        lengths = sizes[which]
        ends = np.append(0, np.cumsum(lengths))
        shift = ((np.cumsum(sizes) - sizes)[which] - ends[:-1]).astype(np.int32)
        at = np.repeat(shift, lengths)
        at += np.arange(len(at), dtype=np.int32)
        data = np.frombuffer(b"".join(ids), np.uint32)[at].tobytes()
        stops = ends[np.searchsorted(places, np.cumsum([len(t) + 1 for t in texts]))] * 4
        return [data[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordEncoder:
    """The encoder of this worker process, which keeps what it remembers from task to task."""
    return WordEncoder(model)


class OpenWindows:
    """At most ``limit`` part-filled windows; ``place`` returns the pieces of those it fills."""

    def __init__(self, window: int, limit: int, first_id: int):
        self.window, self.limit, self.next_id = window, limit, first_id
        self.open: list[tuple[int, list[tuple]]] = []

    def _emit(self, pieces: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for doc_id, start, ids, doc_tokens in pieces:
            rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), doc_tokens, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1
        return rows

    def place(self, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> list[tuple]:
        rows = []
        while ids:
            size = len(ids) // 4
            free = [(self.window - fill, i) for i, (fill, _) in enumerate(self.open)]
            fitting = min((x for x in free if x[0] >= size), default=None)
            if size >= self.window or (not fitting and len(self.open) < self.limit):
                room, fill, pieces = self.window, 0, []
            else:
                room, at = fitting or min(free)
                fill, pieces = self.open.pop(at)
            part, ids = ids[: room * 4], ids[room * 4 :]
            pieces.append((doc_id, start, part, doc_tokens))
            start += len(part) // 4
            fill += len(part) // 4
            if fill == self.window:
                rows += self._emit(pieces)
            else:
                self.open.append((fill, pieces))
        return rows

    def close(self) -> list[tuple]:
        """Emit what is open, padded."""
        return [row for _, pieces in self.open for row in self._emit(pieces)]


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 2048,
    end_id: int = 1,
    open_windows: int = 32,
    merged_partitions: int = 64,
) -> DataFrame:
    """One row per piece: a run of a document's token ids and its place in a sequence.

    ``start`` counts the ids of the document before the piece, ``offset``
    those in the sequence before it; ``ids_crc32`` is the checksum of the ids
    as unsigned 32-bit little-endian integers.  Every document is followed by
    ``end_id``, so a null or empty text is one token.  Repeated rows are
    packed each; null ids stay null.  The tokenizer file is read here and sent
    to the executors; it must drop white space, as word-level BPE files do.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_id]).tobytes()
    names = [x.split()[0] for x in _PIECE.split(", ")]
    types = [pa.int64()] * len(names) + [pa.binary()]

    def fill(batches):
        encode = _encoder(model.value)
        windows = OpenWindows(window, open_windows, TaskContext.get().partitionId() << 32)

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=[*names, "ids"])

        for batch in batches:
            rows = ((i, t or "", len(t or "")) for i, t in zip(*(c.to_pylist() for c in batch.columns)))
            for chunk in in_chunks(rows, 1 << 21):
                pieces = []
                for (doc_id, _, _), ids in zip(chunk, encode([t for _, t, _ in chunk])):
                    pieces += windows.place(doc_id, 0, ids + end, len(ids) // 4 + 1)
                if pieces:
                    yield table([(*p, None) for p in pieces])
        left = [(i, s, len(x) // 4, None, n, None, None, x) for _, w in windows.open for i, s, x, n in w]
        if left:
            yield table(left)

    def merge(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        windows = OpenWindows(window, 1, (1 << 62) + (key[0] << 32))
        rows = []
        for r in pdf.sort_values(["part", "doc_id", "start"]).itertuples():
            rows += windows.place(None if pd.isna(r.doc_id) else int(r.doc_id), r.start, r.ids, r.doc_tokens)
        out = pd.DataFrame(rows + windows.close(), columns=names)
        return out.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    packed = texts.mapInArrow(fill, f"{_PIECE}, ids binary").withColumn("part", F.spark_partition_id())
    stored = RunFolder(docs.sparkSession, "packing").store(packed)
    left = stored.where(F.col("ids").isNotNull()).select("part", "doc_id", "start", "doc_tokens", "ids")
    group = F.floor(F.col("part") / merged_partitions).alias("group")
    merged = left.groupBy(group).applyInPandas(merge, _PIECE)
    return stored.where(F.col("ids").isNull()).select(*names).unionByName(merged)
