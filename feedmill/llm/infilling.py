"""Rearrange documents so that a model learns to fill in their middle.

A text is cut twice and becomes prefix, suffix and middle, each behind a marker
of its own.  The cuts lie between characters, while texts are stored as UTF-8, in
which characters take one to four bytes.  A rank index finds the byte at which a
character starts: straight lines, fitted to the starts of all characters with a
bounded error, predict it, and the stored differences correct the prediction
exactly.  The index takes one byte a character; plain ASCII needs a single line.

All choices follow from a digest of seed and ``doc_id``, so a repeated run, or one
on another cluster, cuts every document in the same places.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.llm.text import batch_slices

#: Markers of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
_SLICE_BYTES = 1 << 22
_MAX_ERROR = 127


class RankIndex:
    """Offsets by rank: fitted lines and what they miss.

    ``offsets`` must rise.  ``firsts`` are ranks at which to start a line, the
    first of them 0; a line that misses an offset by more than ``_MAX_ERROR`` is
    cut in half until none does.
    """

    def __init__(self, offsets: np.ndarray, firsts: np.ndarray):
        self.missed = np.zeros(len(offsets), np.int8)
        starts, slopes = [], []
        begin, end = firsts, np.append(firsts[1:], len(offsets))
        while len(begin):
            sizes = end - begin
            slope = (offsets[end - 1] - offsets[begin]) / np.maximum(sizes - 1, 1)
            line_start = np.cumsum(sizes) - sizes
            steps = np.arange(sizes.sum()) - np.repeat(line_start, sizes)
            ranks = steps + np.repeat(begin, sizes)
            missed = offsets[ranks] - self._on_line(np.repeat(offsets[begin], sizes), np.repeat(slope, sizes), steps)
            fits = np.maximum.reduceat(np.abs(missed), line_start) <= _MAX_ERROR
            fitted = np.repeat(fits, sizes)
            self.missed[ranks[fitted]] = missed[fitted]
            starts.append(begin[fits])
            slopes.append(slope[fits])
            begin, end = begin[~fits], end[~fits]
            middle = (begin + end) // 2
            begin, end = np.concatenate([begin, middle]), np.concatenate([middle, end])
        order = np.argsort(np.concatenate(starts))
        self.starts = np.concatenate(starts)[order]
        self.slopes = np.concatenate(slopes)[order]
        self.bases = offsets[self.starts]

    @staticmethod
    def _on_line(base: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return base + np.rint(slope * steps).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offset of each rank."""
        line = np.searchsorted(self.starts, ranks, "right") - 1
        return self._on_line(self.bases[line], self.slopes[line], ranks - self.starts[line]) + self.missed[ranks]


def cut_texts(texts: list[bytes], cuts: np.ndarray) -> list[list[bytes]]:
    """Each text in pieces, cut before the characters whose numbers its row of ``cuts`` holds."""
    data = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
    ends = np.cumsum([0, *map(len, texts)])
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    firsts = np.searchsorted(starts, ends[:-1])
    index = RankIndex(starts, np.unique(np.append(0, firsts)))
    at = index.offsets(firsts[:, None] + cuts) - ends[:-1, None]
    return [[t[a:b] for a, b in zip([0, *row], [*row, len(t)])] for t, row in zip(texts, at.tolist())]


def _draws(seed: int, count: int) -> list[Column]:
    """Independent 32-bit numbers that depend on the seed and ``doc_id`` only."""
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), name).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(count)]


def fill_in_middle(
    docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20, markers: tuple[str, str, str] = MARKERS
) -> DataFrame:
    """Add ``form``, ``output``, ``prefix_chars`` and ``middle_chars`` to every row.

    ``percent`` of the texts are rearranged: ``suffix_first_percent`` of these to
    suffix, prefix, middle (``spm``), the others to prefix, suffix, middle
    (``psm``).  The rest stay as they are (``plain``), as do empty texts and those
    that hold a marker already; null becomes an empty text, and its ``text`` stays
    null.  Both cuts fall anywhere with equal chance, so every part may be empty.
    The two lengths count characters (code points) and are null for plain texts.

    Whole texts are used, however long.  Repeated rows are cut alike, null ids all
    like an empty one, and input columns named like the new ones are replaced.
    """
    added = ("form", "output", "prefix_chars", "middle_chars")
    docs = docs.drop(*added)
    first, second, kept, order = _draws(seed, 4)
    text = F.coalesce(F.col("text"), F.lit(""))
    places = F.char_length(text) + 1
    plain = (text == "") | (kept % 100 >= percent)
    for marker in markers:
        plain = plain | text.contains(marker)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = [F.least(first % places, second % places), F.greatest(first % places, second % places)]
    planned = docs.withColumns(
        {
            "form": form,
            "output": text,
            "prefix_chars": F.when(~plain, cuts[0]),
            "middle_chars": F.when(~plain, cuts[1] - cuts[0]),
        }
    )
    output_at = planned.columns.index("output")
    prefix, suffix, middle = (m.encode() for m in markers)

    def rearrange(batches):
        for batch in batches:
            for part in batch_slices(batch, output_at, _SLICE_BYTES):
                forms, texts, before, between = (part.column(c) for c in added)
                output = texts.to_pylist()
                rows = [i for i, f in enumerate(forms.to_pylist()) if f != "plain"]
                if rows:
                    before, between = (c.take(pa.array(rows)).to_numpy() for c in (before, between))
                    pieces = cut_texts([output[i].encode() for i in rows], np.stack([before, before + between], axis=1))
                    for i, (p, m, s) in zip(rows, pieces):
                        parts = (suffix, s, prefix, p) if forms[i].as_py() == "spm" else (prefix, p, suffix, s)
                        output[i] = b"".join((*parts, middle, m)).decode()
                columns = list(part.columns)
                columns[output_at] = pa.array(output, pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names)

    return planned.mapInArrow(rearrange, planned.schema)


def original_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {f: F.concat(*(F.get(parts, i) for i in at)) for f, at in order.items()}
    return F.when(form == "plain", output).when(form == "spm", joined["spm"]).otherwise(joined["psm"])
