"""Token ids of whole texts by a byte-level BPE, many texts at a time.

Texts are split where the tokenizer always starts a new pre-token: at a single space or
line break between two other characters, and before a mark that follows a letter or digit.
Each distinct piece is encoded once and its ids are put back wherever it stands.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
WHITE = b"\t\n\v\f\r\x1c\x1d\x1e\x1f "


def _among(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


IS_MARK = _among(MARKS)
IS_WHITE = _among(WHITE)
IS_BREAK = _among(b" \n")
IS_WORD = _among(bytes(c for c in range(128) if chr(c).isalnum()))
# First bytes of longer characters that may be white space, such as the no-break space.
MAY_BE_WHITE = _among(b"\xc2\xe1\xe2\xe3")


def piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces start in the bytes of several texts; ``texts`` holds the texts' own offsets."""
    start = np.zeros(len(data) + 1, bool)
    start[1:-1] = IS_MARK[data[1:]] & IS_WORD[data[:-1]]
    at = np.flatnonzero(IS_BREAK[data])
    at = at[(at > 2) & (at + 1 < len(data))]
    before, after = data[at - 1], data[at + 1]
    # A character of two or three bytes before the space shows by its first byte.
    wide = (before > 127) & (MAY_BE_WHITE[data[at - 2]] | MAY_BE_WHITE[data[at - 3]])
    at = at[~(IS_WHITE[before] | IS_WHITE[after] | wide | MAY_BE_WHITE[after])]
    start[at] = True
    start[at[data[at] == 10] + 1] = True
    start[texts] = True
    return np.flatnonzero(start[:-1])


class TextEncoder:
    """Ids of whole texts, remembering at most about twice ``remember`` distinct pieces."""

    def __init__(self, path: str, remember: int = 500_000):
        # Spark runs one worker per core; threads of the library would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.remember = remember
        self.known: dict[str, bytes] = {}

    def _ids(self, pieces: list[str], repeated: np.ndarray) -> list[bytes]:
        ids = list(map(self.known.get, pieces))
        new = [k for k, found in enumerate(ids) if found is None]
        for some in batched(new, 10_000):
            for k, x in zip(some, self.model.encode_batch_fast([pieces[k] for k in some], add_special_tokens=False)):
                ids[k] = np.array(x.ids, "<u4").tobytes()
        # Most pieces never come again; once there are many, only what comes twice at once is kept.
        full = len(self.known) > self.remember
        self.known.update((pieces[k], ids[k]) for k in new if repeated[k] or not full)
        if len(self.known) > 2 * self.remember:
            self.known = {}
        return ids

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text closed by the id ``end``, and where each text begins there.

        The second array has one entry more than there are texts.  A null counts as empty.
        """
        texts = pc.fill_null(texts, "")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        first, last = int(offsets[0]), int(offsets[-1])
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first:last]
        offsets = offsets - first
        starts = piece_starts(data, offsets) if len(data) else np.zeros(0, np.int64)
        for token in self.special:  # one in a text must not be split
            whole = np.flatnonzero(pc.match_substring(texts, token))
            for k in whole:
                starts = starts[(starts <= offsets[k]) | (starts >= offsets[k + 1])]
        pieces = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)
        ).dictionary_encode()
        places = pieces.indices.to_numpy()
        ids = self._ids(pieces.dictionary.to_pylist(), np.bincount(places) > 1)
        closing = pa.array([*ids, np.array([end], "<u4").tobytes()], pa.large_binary())
        ends = np.searchsorted(starts, offsets[1:])
        order = np.insert(places, ends, len(ids))
        placed = closing.take(pa.array(order))
        bounds = np.frombuffer(placed.buffers()[1], np.int64)[:len(order) + 1] // 4
        text_ends = bounds[ends + np.arange(1, len(texts) + 1)]
        return np.frombuffer(placed.buffers()[2], "<u4", int(bounds[-1])), np.append(0, text_ends)


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process: what it has learned serves all of its tasks."""
    return TextEncoder(path)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 8 << 20
                  ) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or of one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = total[first - 1] if first else 0
            last = max(int(np.searchsorted(total, before + size, "right")), first + 1)
            yield batch.slice(first, last - first)
            first = last
