"""Columnar tokenization: split Arrow text into pre-tokens, encode each distinct one once.

A byte-level BPE tokenizer first splits a text into pre-tokens (words with their leading
space, numbers, punctuation, white space) and then encodes each on its own. Words repeat,
so encoding every distinct pre-token once per batch and remembering it in the worker gives
the same ids as encoding whole texts, in a fraction of the time. Tokenizers with any other
pre-tokenizer or a normalizer encode whole texts instead.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .worker_cache import WorkerCache, keep_latest

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Characters of text handled at once; bounds the memory of the split's working arrays.
WINDOW_CHARS = 4_000_000


@functools.cache
def _char_classes() -> np.ndarray:
    """The class of every Unicode code point, as the split pattern of byte-level BPE sees it."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)),
                        np.uint8, 0x110000)
    table[[*range(9, 14), 0x85]] = SPACE
    return table


def _starts(chars: np.ndarray, doc_starts: np.ndarray) -> np.ndarray:
    """Which characters begin a pre-token; ``doc_starts`` are those that begin a text.

    The pattern is: the contractions 's 't 're 've 'm 'll 'd; then runs of letters, of numbers
    or of other signs, each with at most one leading space; then white space, whose last
    character is left for what follows.
    """
    kind = _char_classes()[chars]
    first = np.zeros(len(chars) + 1, bool)
    first[doc_starts] = True
    first[-1] = True
    is_space = kind == SPACE
    before = np.roll(kind, 1)
    blank_before = np.roll(chars == 32, 1) & ~first[:-1]
    text_follows = ~np.roll(is_space, -1) & ~first[1:]
    start = np.where(is_space, (before != SPACE) | text_follows, (kind != before) & ~blank_before) | first[:-1]
    quotes = np.flatnonzero((chars == 39) & start)
    if len(quotes):
        padded = np.concatenate([chars, np.zeros(3, chars.dtype)])
        ends = np.concatenate([first, np.ones(3, bool)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~ends[quotes + 1]
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        long &= ~ends[quotes + 1] & ~ends[quotes + 2]
        start[quotes[short | long] + 1] = False
        after = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        after = after[after < len(chars)]
        start[after[kind[after] == LETTER]] = True
    return start


def split_pretokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All pre-tokens of ``texts`` (no nulls) in order, and how many each text has."""
    texts = texts.cast(pa.large_string())
    joined = "".join(texts.to_pylist())
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    if not len(chars):
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    starts = np.flatnonzero(_starts(chars, begins[begins < len(chars)]))
    counts = np.searchsorted(starts, ends) - np.searchsorted(starts, begins)
    width = 1 + (chars >= 0x80).astype(np.int8) + (chars >= 0x800) + (chars >= 0x10000)
    at = np.concatenate([[0], np.cumsum(width, dtype=np.int64)])
    offsets = at[np.concatenate([starts, [len(chars)]])]
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(joined.encode()))
    return pieces, counts


def windows(texts: pa.Array, chars: int = WINDOW_CHARS):
    """Slices of ``texts`` of about ``chars`` characters, nulls replaced by empty text."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(texts):
        done = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, done + chars, "right")))
        yield texts.slice(begin, end - begin)
        begin = end


class TextEncoder:
    """Encodes Arrow text with a tokenizer file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        layout = json.loads(self.tokenizer.to_str())
        split = layout.get("pre_tokenizer") or {}
        self.splits = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                       and not split.get("add_prefix_space") and not layout.get("normalizer"))
        self.special = [t["content"] for t in layout.get("added_tokens") or []]
        self.ids = WorkerCache(self._encode)
        self.lengths = WorkerCache(self._count)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _count(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _whole(self, texts: pa.Array) -> np.ndarray:
        """Texts that must be encoded whole: all, or those that hold an added token's text."""
        whole = np.full(len(texts), not self.splits)
        for token in self.special if self.splits else ():
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return whole

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as little-endian unsigned 32-bit arrays; null counts as empty."""
        out = []
        for part in windows(texts):
            whole = self._whole(part)
            pieces, counts = split_pretokens(pc.if_else(pa.array(whole), "", part))
            coded = pieces.dictionary_encode()
            known = self.ids.get_all(coded.dictionary.to_pylist())
            size = np.fromiter(map(len, known), np.int64, len(known)) // 4
            lists = pa.LargeListArray.from_arrays(
                np.concatenate([[0], np.cumsum(size)]), np.frombuffer(b"".join(known), "<u4"))
            order = coded.indices
            flat = lists.take(order).flatten().to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(size[order.to_numpy(zero_copy_only=False)])])
            bounds = ends[np.cumsum(counts)]
            ids = np.split(flat, bounds[:-1]) if len(bounds) else []
            for i in np.flatnonzero(whole):
                ids[i] = np.frombuffer(self._encode([part[int(i)].as_py()])[0], "<u4")
            out += ids
        return out

    def count(self, texts: pa.Array, frequent: dict[str, int] | None = None) -> np.ndarray:
        """The number of ids of each text; ``frequent`` holds lengths known beforehand."""
        frequent, out = frequent or {}, [np.zeros(0, np.int64)]
        for part in windows(texts):
            whole = self._whole(part)
            pieces, counts = split_pretokens(pc.if_else(pa.array(whole), "", part))
            coded = pieces.dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            size = np.fromiter((frequent.get(p, -1) for p in distinct), np.int64, len(distinct))
            misses = np.flatnonzero(size < 0)
            size[misses] = self.lengths.get_all([distinct[i] for i in misses])
            ends = np.concatenate([[0], np.cumsum(size[coded.indices.to_numpy(zero_copy_only=False)])])
            totals = np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])
            for i in np.flatnonzero(whole):
                totals[i] = self._count([part[int(i)].as_py()])[0]
            out.append(totals)
        return np.concatenate(out)


def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept with its memory between tasks."""
    return keep_latest(("encoder", path), lambda: TextEncoder(path))
