"""Token ids of whole texts by a tokenizer that never joins words, many words at a time.

A tokenizer of this kind lower-cases a text and cuts it into runs of letters,
single digits and runs of other marks before it looks at any pair of
characters. So each distinct run is tokenized once and remembered, and a text's
ids are looked up by the hashes of its runs. The result equals the tokenizer's
own; what the cuts below can't tell apart for sure is given to it whole.
"""

from __future__ import annotations

import json

import numpy as np

from adlytics.llm.hash_index import HashIndex
from adlytics.llm.texts import LOWER_CASE, SpanHashes

# Runs and ids that a worker remembers: 16 to 60 MB.
MOST_RUNS, MOST_IDS = 1_000_000, 12_000_000
# Longer runs are no words; texts that hold one are tokenized whole.
LONGEST_RUN = 200

_SPACE, _LETTER, _DIGIT, _MARK, _WIDE = range(5)
_KINDS = np.full(256, _MARK, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = _SPACE
_KINDS[48:58] = _DIGIT
_KINDS[65:91] = _KINDS[97:123] = _LETTER
_KINDS[128:] = _WIDE
# Characters from À to ÿ are letters, but for × and ÷; they start with byte 0xC3.
_ACCENTED = np.zeros(256, bool)
_ACCENTED[0x80:0xC0] = True
_ACCENTED[[0x97, 0xB7]] = False

# Where a run ends: at any change of kind, but a wide character may belong to either
# side unless a digit is next to it. Each digit stands alone.
_CUTS = np.zeros((5, 5), bool)
_CUTS[_SPACE, 1:] = _CUTS[_DIGIT, 1:] = _CUTS[1:, _DIGIT] = True
_CUTS[_LETTER, _MARK] = _CUTS[_MARK, _LETTER] = True
_CUTS = _CUTS.ravel()

_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _byte_letters() -> dict[int, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + n for n, b in enumerate(others)}


class WordTokenizer:
    """Encodes texts given as one byte array; ids are below 65,536."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.splits = json.dumps(_PATTERN) in self.tokenizer.to_str()
        self.byte_letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.known = HashIndex()
        self.starts, self.ids, self.used = np.zeros(1 << 16, np.int64), np.zeros(1 << 18, np.uint16), 0

    def _run_ids(self, runs: list[bytes]) -> list[list[int]]:
        found: list[list[int] | None] = []
        others = []
        for run in runs:
            text = run.decode()
            # These need no normalizing but lower case, and are one unit of the tokenizer's.
            if "'" not in text and (text.isascii() or text.isalpha() and max(text) <= "ÿ"):
                letters = text.lower().encode().decode("latin-1").translate(self.byte_letters)
                found.append([t.id for t in self.tokenizer.model.tokenize(letters)])
            else:
                others.append(text)
                found.append(None)
        rest = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False)) if others else iter(())
        return [ids if ids is not None else next(rest).ids for ids in found]

    def _learn(self, hashes: np.ndarray, runs: list[bytes]) -> None:
        found = self._run_ids(runs)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for one in found for i in one), np.uint16, int(lengths.sum()))
        first = self.known.size
        while first + len(runs) >= len(self.starts):
            self.starts = np.resize(self.starts, 2 * len(self.starts))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[first : first + len(runs)] = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        self.starts[first + len(runs)] = self.used
        self.known.add(hashes)

    def _whole(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])]
        return [np.array(e.ids, np.uint16) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of letters, digits and marks."""
        kinds = _KINDS[data]
        lead = np.flatnonzero(data[:-1] == 0xC3)
        lead = lead[_ACCENTED[data[lead + 1]]]
        kinds[lead] = kinds[lead + 1] = _LETTER
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = _CUTS[kinds[:-1] * np.uint8(5) + kinds[1:]]
        inside = kinds != _SPACE
        quotes = np.flatnonzero(data == 39)
        if len(quotes):
            # A word with an apostrophe stays whole, as the tokenizer has endings like 's.
            first = inside.copy()
            first[1:] &= ~inside[:-1]
            first[offsets[:-1][offsets[:-1] < len(data)]] = True
            words = np.append(np.flatnonzero(first), len(data))
            after = np.unique(np.searchsorted(words, quotes, side="right"))
            covered = np.zeros(len(data) + 2, np.int8)
            covered[words[after - 1] + 1] += 1
            covered[words[after]] -= 1
            begins &= np.cumsum(covered[:-1], dtype=np.int8) == 0
        begins[offsets] = True
        ends = inside & (begins[1:] | ~np.append(inside[1:], False))
        begins[:-1] &= inside
        return np.flatnonzero(begins[:-1]), np.flatnonzero(ends) + 1

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: the ids of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``.

        ``data`` and ``offsets`` are what ``texts.text_bytes`` returns.
        """
        if not len(data):
            return np.empty(0, np.uint16), np.zeros(len(offsets), np.int64)
        starts, ends = self._runs(data, offsets)
        whole = np.zeros(len(offsets) - 1, bool)
        if not self.splits:
            whole[:] = True
        # "<|" may begin a special token, which is matched before anything else.
        odd = np.concatenate([np.flatnonzero((data[:-1] == 60) & (data[1:] == 124)), starts[ends - starts > LONGEST_RUN]])
        whole[np.searchsorted(offsets, odd, side="right") - 1] = True
        if whole.any():
            keep = ~whole[np.searchsorted(offsets, starts, side="right") - 1]
            starts, ends = starts[keep], ends[keep]

        hashes = SpanHashes(data, LOWER_CASE).of(starts, ends)
        numbers = self.known.find(hashes)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            _, first = np.unique(hashes[new], return_index=True)
            if self.known.size + len(first) > MOST_RUNS or self.used > MOST_IDS:
                self._forget()
                new = np.arange(len(hashes))
                _, first = np.unique(hashes, return_index=True)
            first = new[first]
            raw = data.tobytes()
            self._learn(hashes[first], [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            numbers[new] = self.known.find(hashes[new])

        begins = self.starts[numbers]
        lengths = self.starts[numbers + 1] - begins
        stops = np.cumsum(lengths)
        total = int(stops[-1]) if len(stops) else 0
        ids = self.ids[np.repeat(begins - (stops - lengths), lengths) + np.arange(total)]
        bounds = np.concatenate([[0], stops])[np.searchsorted(starts, offsets)]
        if not whole.any():
            return ids, bounds
        parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for at in np.flatnonzero(whole):
            parts[at] = self._whole(data, offsets[at : at + 2])[0]
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


_tokenizers: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, with what it remembers, per worker process."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def release_tokenizers() -> None:
    """Free what a reused worker process remembers from tokenizing."""
    _tokenizers.clear()
