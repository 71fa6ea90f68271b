"""Token ids of whole texts by the tokenizers library, which sees each distinct chunk of text once.

Byte-pair tokenizers with the usual split patterns never join characters across a single space between two
other characters that are not white space.  A text's ids are therefore those of the chunks between such spaces.
A worker keeps what it has computed for the chunks it has met, and puts texts together from them with numpy.
Texts with a special token's string go to the library whole.

Chunks are looked up in a hash table of numpy arrays.  A chunk is known by 128 bits computed from all its bytes
and its length.  The table has a fixed size and the ids are kept in 32-bit arrays, so a worker's memory stays
under about 100 MB however many distinct words a corpus has; chunks met later are encoded each time.
"""

from __future__ import annotations

import functools
import itertools
import os
from typing import NamedTuple

import numpy as np

TABLE_BITS = 21
KEPT_CHUNKS = 1_400_000  # two thirds of the table
KEPT_LENGTH = 64         # bytes
STEP_CHARS = 1_000_000   # texts handled at a time
_JOINED = 200            # chunks that the library gets as one string

_END = 255               # stands between texts; no UTF-8 text holds this byte
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32, _END]] = True
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of many runs, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Chunks(NamedTuple):
    """Texts cut into chunks: their bytes, where chunks start and end there, and each text's first chunk."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode()


def _blank_near(data: np.ndarray, spaces: np.ndarray) -> np.ndarray:
    """Whether white space of any kind, or a text's end, comes right before or after each of these spaces."""
    before, after = data[spaces - 1], data[spaces + 1]
    near = _BLANK[before] | _BLANK[after]
    # White space of two or three bytes: C2 85, C2 A0, E1 9A 80, E2 80 80-AF, E2 81 9F, E3 80 80.
    first = np.flatnonzero((after == 0xC2) | ((after >= 0xE1) & (after <= 0xE3)))
    second, third = data[spaces[first] + 2], data[spaces[first] + 3]
    lead = after[first]
    near[first] |= (((lead == 0xC2) & ((second == 0x85) | (second == 0xA0)))
                    | ((lead != 0xC2) & (second <= 0x9A) & _third_of_blank(third)))
    last = np.flatnonzero(before >= 0x80)
    third, second, lead = (data[spaces[last] - k] for k in (1, 2, 3))
    near[last] |= (((second == 0xC2) & ((third == 0x85) | (third == 0xA0)))
                   | ((lead >= 0xE1) & (lead <= 0xE3) & (second <= 0x9A) & _third_of_blank(third)))
    return near


def _third_of_blank(third: np.ndarray) -> np.ndarray:
    return (third <= 0x8B) | (third == 0x9F) | (third == 0xA8) | (third == 0xA9) | (third == 0xAF)


def cut_chunks(texts: list[str], whole: list[bool] | None = None) -> Chunks:
    """Cut texts before each space that stands alone; texts marked ``whole`` are one chunk each."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"\xff\xff\xff" + b"\xff".join(raw) + b"\xff" * 16, np.uint8)
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    firsts = 3 + np.cumsum(sizes + 1) - (sizes + 1)
    spaces = np.flatnonzero(data == 32)
    spaces = spaces[~_blank_near(data, spaces)]
    if whole is not None and any(whole):
        spaces = spaces[~np.array(whole)[np.searchsorted(firsts, spaces, "right") - 1]]
    starts = np.concatenate([firsts[sizes > 0], spaces])
    starts.sort(kind="stable")
    bounds = np.searchsorted(starts, np.append(firsts, len(data)))
    ends = np.append(starts[1:], len(data))
    full = np.flatnonzero(sizes > 0)
    ends[bounds[full + 1] - 1] = firsts[full] + sizes[full]
    return Chunks(data, starts, ends, bounds)


class ChunkCache:
    """What a worker has computed for distinct chunks, by entry number.

    ``_fill`` computes the values of new chunks and stores them from an entry on.
    """

    def __init__(self, kept: int = KEPT_CHUNKS, bits: int = TABLE_BITS):
        self._kept, self._shift, self._last = kept, np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.zeros((2, 1 << bits), np.uint64)
        self._entries = np.full(1 << bits, -1, np.int32)
        self._used = 0

    def _fill(self, chunks: Chunks, which: np.ndarray, at: int) -> None:
        raise NotImplementedError

    @staticmethod
    def _chunk_keys(chunks: Chunks, which: np.ndarray) -> np.ndarray:
        eights = np.ndarray((len(chunks.data) - 7,), "<u8", chunks.data, strides=(1,))
        starts = chunks.starts[which]
        lengths = chunks.ends[which] - starts
        keys = np.stack([lengths, lengths]).astype(np.uint64) * np.array([[0x9E3779B97F4A7C15], [0xD6E8FEB86659FD93]], np.uint64)
        live = np.arange(len(which))
        for at in range(0, KEPT_LENGTH, 8):
            if at:
                live = live[lengths[live] > at]
                if not len(live):
                    break
            word = eights[starts[live] + at] & _MASKS[np.minimum(lengths[live] - at, 8)]
            a = (keys[0, live] ^ word) * np.uint64(0xBF58476D1CE4E5B9)
            b = (keys[1, live] + word) * np.uint64(0x94D049BB133111EB)
            keys[0, live], keys[1, live] = a ^ (a >> np.uint64(32)), b ^ (b >> np.uint64(29))
        keys[0] *= np.uint64(0x9E3779B97F4A7C15)
        return keys

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(keys.shape[1], -1, np.int64)
        live, slots = np.arange(keys.shape[1]), (keys[0] >> self._shift).astype(np.int64)
        while len(live):
            entry = self._entries[slots]
            same = (entry >= 0) & (self._keys[0, slots] == keys[0, live]) & (self._keys[1, slots] == keys[1, live])
            found[live[same]] = entry[same]
            on = (entry >= 0) & ~same
            live, slots = live[on], (slots[on] + 1) & self._last
        return found

    def _insert(self, keys: np.ndarray, first: int) -> None:
        live, slots = np.arange(keys.shape[1]), (keys[0] >> self._shift).astype(np.int64)
        while len(live):
            free = self._entries[slots] < 0
            self._entries[slots[free]] = first + live[free]  # of several for one slot, the last stays
            own = free & (self._entries[slots] == first + live)
            self._keys[:, slots[own]] = keys[:, live[own]]
            live, slots = live[~own], (slots[~own] + 1) & self._last

    def places(self, chunks: Chunks) -> np.ndarray:
        """Entry of each chunk.  Entries that are not kept hold until the next call."""
        short = np.flatnonzero(chunks.ends - chunks.starts <= KEPT_LENGTH)
        keys = self._chunk_keys(chunks, short)
        found = np.full(len(chunks.starts), -1, np.int64)
        found[short] = self._find(keys)
        new = np.flatnonzero(found[short] < 0)
        if len(new):  # each distinct one once
            order = new[np.lexsort(keys[:, new])]
            differs = np.ones(len(order), bool)
            differs[1:] = (keys[:, order[1:]] != keys[:, order[:-1]]).any(0)
            number = np.cumsum(differs) - 1
            firsts = order[differs]
            found[short[order]] = self._used + number
            kept = min(self._kept - self._used, len(firsts))
            self._fill(chunks, short[firsts], self._used)
            self._insert(keys[:, firsts[:kept]], self._used)
        else:
            firsts, kept = new, 0
        long = np.flatnonzero(found < 0)
        if len(long):
            found[long] = self._used + len(firsts) + np.arange(len(long))
            self._fill(chunks, long, self._used + len(firsts))
        self._used += kept
        return found


class Runs:
    """A growing list of runs of numbers.  Writing at a run drops all runs from there on."""

    def __init__(self, dtype):
        self._ends, self._values = np.zeros(1 << 12, np.int64), np.zeros(1 << 14, dtype)

    def put(self, at: int, lengths: np.ndarray, values: np.ndarray) -> None:
        while at + len(lengths) >= len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        start = int(self._ends[at])
        while start + len(values) > len(self._values):
            self._values = np.concatenate([self._values, np.zeros_like(self._values)])
        self._ends[at + 1:at + 1 + len(lengths)] = start + np.cumsum(lengths)
        self._values[start:start + len(values)] = values

    def get(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All values of these runs one after another, and each run's length."""
        starts = self._ends[places]
        lengths = self._ends[places + 1] - starts
        return self._values[ragged(starts, lengths)], lengths


def joined_chunks(chunks: Chunks, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(joinable, others) of these chunks: joinable ones start with a space and do not end with white space, so
    that any of them can follow another without a change to the tokens of either."""
    last = chunks.ends[which] - 1
    joinable = (chunks.data[chunks.starts[which]] == 32) & (chunks.data[last] < 128) & ~_BLANK[chunks.data[last]]
    # A last character of several bytes is looked up like one before a space.
    wide = np.flatnonzero((chunks.data[last] >= 128) & (chunks.data[chunks.starts[which]] == 32))
    third, second, lead = (chunks.data[last[wide] - k] for k in (0, 1, 2))
    joinable[wide] = ~(((second == 0xC2) & ((third == 0x85) | (third == 0xA0)))
                       | ((lead >= 0xE1) & (lead <= 0xE3) & (second <= 0x9A) & _third_of_blank(third)))
    return np.flatnonzero(joinable), np.flatnonzero(~joinable)


def join_bytes(chunks: Chunks, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Chunks one after another: their bytes, each one's length, and strings of ``_JOINED`` chunks."""
    lengths = chunks.ends[which] - chunks.starts[which]
    flat = chunks.data[ragged(chunks.starts[which], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    cuts = [*ends[::_JOINED].tolist(), int(ends[-1])]
    return flat, lengths, [flat[a:b].tobytes().decode() for a, b in itertools.pairwise(cuts) if b > a]


class ChunkEncoder(ChunkCache):
    """Encodes lists of texts with one tokenizer file, without adding special tokens.

    With ``plain_specials`` the strings of special tokens count as ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False, kept: int = KEPT_CHUNKS, bits: int = TABLE_BITS):
        super().__init__(kept, bits)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.special = [] if plain_specials else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._ids = Runs(np.uint32)
        self.sizes = None  # bytes of each token, where the tokenizer keeps texts as they are
        if self.tokenizer.normalizer is None:
            vocabulary = self.tokenizer.get_vocab()
            self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            for token, i in vocabulary.items():  # written with one character for each byte
                self.sizes[i] = len(token)

    def _fill(self, chunks: Chunks, which: np.ndarray, at: int) -> None:
        self._ids.put(at, *self.new_ids(chunks, which))

    def new_ids(self, chunks: Chunks, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each of these chunks has, and all ids, computed by the library."""
        joinable, others = joined_chunks(chunks, which)
        counts = np.zeros(len(which), np.int64)
        flat, lengths, strings = join_bytes(chunks, which[joinable])
        if self.sizes is None:
            found = self.tokenizer.encode_batch(strings, add_special_tokens=False)
        else:
            found = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(itertools.chain.from_iterable(e.ids for e in found), np.uint32)
        firsts = np.cumsum(lengths) - lengths
        if self.sizes is None:  # the library says at which character of its string each token starts
            starts = np.fromiter((a for e in found for a, _ in e.offsets), np.int64, len(ids))
            before = np.concatenate([[0], np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings)))])
            starts += np.repeat(before[:-1], [len(e) for e in found])
            firsts = np.concatenate([[0], np.cumsum((flat & 0xC0) != 0x80)])[firsts]
        else:
            starts = np.cumsum(self.sizes[ids]) - self.sizes[ids]
        counts[joinable] = np.bincount(np.searchsorted(firsts, starts, "right") - 1, minlength=len(joinable))
        alone = [e.ids for e in self.tokenizer.encode_batch_fast([chunks.text(i) for i in which[others]], add_special_tokens=False)]
        counts[others] = np.fromiter(map(len, alone), np.int64, len(alone))
        # Back to the order of the chunks.
        ids = np.concatenate([ids, np.fromiter(itertools.chain.from_iterable(alone), np.uint32)])
        order = np.concatenate([joinable, others])
        starts = np.zeros(len(which), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return counts, ids[ragged(starts, counts)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids start, with the total at the end."""
        chunks = cut_chunks(texts, [any(s in t for s in self.special) for t in texts])
        ids, lengths = self._ids.get(self.places(chunks))
        return ids, np.concatenate([[0], np.cumsum(lengths)])[chunks.bounds]


@functools.lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file; it lives as long as the Python worker."""
    return ChunkEncoder(path)


def text_steps(texts: list[str | None], characters: int = STEP_CHARS):
    """Cut a batch into (first, end) row ranges of about so many characters, or one longer text."""
    first = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > first and size + n > characters:
            yield first, i
            first, size = i, 0
        size += n
    if first < len(texts):
        yield first, len(texts)
