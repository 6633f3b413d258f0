"""Find and remove passages of benchmark items in training documents.

The normalised words of all items form one suffix automaton, which knows
every run of words that occurs in any item.  A document streams through it
word by word while the length of the longest run ending there is tracked.  A
run of ``window`` words or more is a hit, as is a whole item that is shorter
than that; hits that touch form a span.

The automaton is built in each task from the item texts, which are sent to
the executors.  Items of more than ``PART_BYTES`` in total are dealt into parts
with an automaton each, one at a time in memory; every document is searched
for every part.  No window crosses two items, so the union of what the parts
find is what one automaton would find.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm.text import in_chunks

#: Item text of one automaton, which takes about 120 times as much memory.
PART_BYTES = 2_000_000
#: Documents held while the automata of several parts are built in turn.
HELD_BYTES = 1 << 26

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_PLAIN = bytes(b if _WORD.fullmatch(bytes([b])) else 32 for b in range(256)).lower()


def item_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(_PLAIN).split()


class ItemAutomaton:
    """Suffix automaton over the words of several items."""

    def __init__(self, items: list[tuple[int, bytes]], window: int):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        words = [(item, w) for item, text in items if (w := item_words(text))]
        for _, item in words:
            last = 0
            for word in item:
                last = self._extend(last, word)
        #: Items by the state of a window of theirs, and the length of the windows that end in it.
        self.items: dict[int, dict[int, set[int]]] = {}
        for item, text in words:
            size = min(window, len(text))
            for state, length in self._walk(text):
                if length >= size:
                    self.items.setdefault(self._shortest(state, size), {}).setdefault(size, set()).add(item)
        self.shortest = min((size for sizes in self.items.values() for size in sizes), default=0)
        self._endings: dict[int, list[tuple[int, set[int]]]] = {}

    def _new(self, length: int, link: int, steps: dict[bytes, int]) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.steps) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the longest run of ``state`` plus ``word``."""
        target = self.steps[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        twin = self._new(self.lengths[state] + 1, self.links[target], dict(self.steps[target]))
        self.links[target] = twin
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = twin
            state = self.links[state]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._new(self.lengths[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.links[last]
        if last >= 0:
            self.links[new] = self._split(last, word)
        return new

    def _shortest(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of ``state``."""
        while self.lengths[self.links[state]] >= size:
            state = self.links[state]
        return state

    def _walk(self, words: list[bytes]):
        """Yield the state and length of the longest known run that ends at each word."""
        steps, links, lengths = self.steps, self.links, self.lengths
        state = length = 0
        for word in words:
            target = steps[state].get(word)
            if target is None:
                while state and target is None:
                    state = links[state]
                    target = steps[state].get(word)
                length = lengths[state]
            if target is None:
                length = 0
            else:
                state = target
                length += 1
            yield state, length

    def _windows(self, state: int) -> list[tuple[int, set[int]]]:
        """Length and items of the windows that end in ``state``, longest first."""
        found = self._endings.get(state)
        if found is None:
            found, at = [], state
            while at > 0:
                found += self.items.get(at, {}).items()
                at = self.links[at]
            self._endings[state] = found = sorted(found, key=lambda x: -x[0])
        return found

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[int]]:
        """Spans ``[start, stop]`` of hit words, and the items found."""
        spans: list[list[int]] = []
        items: set[int] = set()
        for stop, (state, length) in enumerate(self._walk(words), 1):
            if not length or length < self.shortest:
                continue
            fitting = [(size, found) for size, found in self._windows(state) if size <= length]
            if fitting:
                start = stop - fitting[0][0]
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, stop])
                items.update(*(found for _, found in fitting))
        return spans, items


def _united(spans: list[list[int]]) -> list[list[int]]:
    """Spans in order, those that overlap or touch as one."""
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def _cut(text: bytes, spans: list[list[int]]) -> str:
    """``text`` without the hit spans, from the first to the last letter of each."""
    at = [m.span() for m in _WORD.finditer(text)]
    kept, done = [], 0
    for start, stop in spans:
        kept.append(text[done : at[start][0]])
        done = at[stop - 1][1]
    return b"".join([*kept, text[done:]]).decode()


def item_hits(docs: DataFrame, items: DataFrame, window: int = 10, clean: bool = False) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``item_ids`` to every row, and ``clean_text`` if asked for.

    ``item_ids`` lists the items with a hit, sorted.  ``clean_text`` is the
    text without the hit spans, otherwise unchanged; null stays null.  Without
    it, the result leaves ``text`` out.  Null and empty texts have no words.
    Items without words or id are ignored; repeated items count once.  Input
    columns named like the added ones are replaced.
    """
    known = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("binary")).dropna().distinct()
    rows = ((r[0], bytes(r[1]), len(r[1])) for r in known.toLocalIterator())
    context = docs.sparkSession.sparkContext
    parts = [context.broadcast([r[:2] for r in part]) for part in in_chunks(rows, PART_BYTES)]
    docs = docs.drop("n_words", "n_hit", "item_ids", "clean_text")
    kept = [i for i, name in enumerate(docs.columns) if clean or name != "text"]
    text_at = docs.columns.index("text")
    none = F.lit(None)
    names = {"n_words": "bigint", "n_hit": "bigint", "item_ids": "array<bigint>"} | ({"clean_text": "string"} if clean else {})
    added = [none.cast(kind).alias(name) for name, kind in names.items()]
    types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.string())[: len(added)]
    schema = docs.select(*(docs.columns[i] for i in kept), *added).schema

    def scan(batches):
        automaton = None
        for held in in_chunks(((batch, batch.nbytes) for batch in batches), HELD_BYTES if len(parts) > 1 else 0):
            found = [[([], set())] * batch.num_rows for batch, _ in held]
            for part in parts:
                if automaton is None or len(parts) > 1:
                    automaton = None  # frees the one before
                    automaton = ItemAutomaton(sorted(part.value), window)
                for (batch, _), hits in zip(held, found):
                    for i, text in enumerate(batch.column(text_at)):
                        spans, ids = automaton.hits(item_words((text.as_py() or "").encode()))
                        if spans:
                            hits[i] = (hits[i][0] + spans, hits[i][1] | ids)
            for (batch, _), hits in zip(held, found):
                rows = []
                for text, (spans, ids) in zip(batch.column(text_at), hits):
                    text, spans = text.as_py(), _united(spans)
                    data = None if text is None else text.encode()
                    cut = _cut(data, spans) if clean and spans else text
                    rows.append((len(item_words(data)), sum(b - a for a, b in spans), sorted(ids), cut))
                new = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *new], names=all_names)

    all_names = schema.names
    return docs.mapInArrow(scan, schema)
