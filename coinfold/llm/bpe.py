"""Byte-pair encoding and decoding with a segment tree over adjacent pairs.

Every word is a row of symbols.  The leaves of its segment tree hold the rank of
each adjacent pair with its position, so the root is the leftmost pair of lowest
rank.  That pair is merged, the changed leaves are updated along their paths, and
this repeats until no pair can be merged.  Words of similar length advance
together, one merge of each at a time, so a step is a few array operations.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from coinfold.llm.common import ragged, text_chunks, weighted

#: The pre-tokeniser patterns of the two supported kinds of vocabulary.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

#: Stands for "no pair" in a segment tree; symbols merged together.
NONE = np.int32(2**31 - 1)
SYMBOLS = 1 << 15
#: The cache of encoded words: slots to find them by hash, and the token ids it may hold.
SLOT_BITS = 20
CACHED_IDS = 4_000_000
KNOWN_WORDS = 200_000
#: Stretches up to this many bytes are hashed eight bytes at a time; masks of the first bytes of eight.
SHORT = 32
FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
#: Up to this many bytes, all nodes of a segment tree are renewed at once, not only those above a change.
WHOLE_TREES = 32


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = iter(range(256, 512))
    return [chr(b) if b in set(own) else chr(next(rest)) for b in range(256)]


def mixed(key: np.ndarray) -> np.ndarray:
    """Numbers in which every bit depends on all bits of ``key``; different keys stay different."""
    key = (key ^ key >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    key = (key ^ key >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return key ^ key >> np.uint64(33)


def stretch_keys(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``raw``, from eight bytes at a time."""
    lengths = ends - starts
    eight = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))
    key = mixed((lengths + 1).astype(np.uint64))
    for at in range(0, SHORT, 8):
        rows = np.flatnonzero(lengths > at)
        kept = FIRST_BYTES[np.minimum(lengths[rows] - at, 8)]
        key[rows] = mixed(key[rows] ^ eight[starts[rows] + at] & kept)
    if len(rows := np.flatnonzero(lengths > SHORT)):
        at, sizes = ragged(starts[rows], lengths[rows]), lengths[rows]
        offset = at - np.repeat(starts[rows], sizes)
        sums = np.add.reduceat(weighted(np.frombuffer(raw, np.uint8)[at], offset), np.cumsum(sizes) - sizes)
        key[rows] = mixed(key[rows] ^ sums)
    return key


class Vocabulary:
    """A tokeniser file: symbols of single bytes, ranked merges and special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.words = bool(suffix)
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + suffix] for c in letters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.base = max(max(ids.values()), *(t["id"] for t in spec["added_tokens"])) + 2
        keys = np.array([ids[a] * self.base + ids[b] for a, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        # Ranks of pairs of single bytes, inside a word and at its end.
        self.byte_ranks = np.stack([self.ranks(self.inner[:, None], right[None, :]) for right in (self.inner, self.last)])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None
        self.pattern = regex.compile(WORD_LEVEL if self.words else BYTE_LEVEL)
        self.split_stretches = regex.compile(WORD_LEVEL + "| ")
        byte_of = {c: b for b, c in enumerate(letters)}
        pieces = [b""] * self.base
        for token, i in ids.items():
            end = b" " if suffix and token.endswith(suffix) else b""
            token = token[: len(token) - len(suffix)] if end else token
            pieces[i] = (bytes(byte_of[c] for c in token) if all(c in byte_of for c in token)
                         else token.encode()) + end
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self.piece_lengths = np.array([len(p) for p in pieces], np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.forget()

    def forget(self) -> None:
        """Empty the cache of encoded words."""
        self.known: dict[str, int] = {}
        self.seen = np.zeros(1 << SLOT_BITS, np.uint64)
        self.place = np.zeros(1 << SLOT_BITS, np.int32)
        self.starts = np.zeros(1024, np.int32)
        self.lengths = np.zeros(1024, np.int32)
        self.ids = np.zeros(1024, np.int32)
        self.n_words = self.n_ids = 0

    def store(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Append the ids of some words; returns their places in the store."""
        words, end = self.n_words + len(lengths), self.n_ids + len(ids)
        if words > len(self.starts):
            self.starts = np.resize(self.starts, 2 * words)
            self.lengths = np.resize(self.lengths, 2 * words)
        if end > len(self.ids):
            self.ids = np.resize(self.ids, 2 * end)
        places = np.arange(self.n_words, words)
        self.starts[places] = self.n_ids + np.cumsum(lengths) - lengths
        self.lengths[places] = lengths
        self.ids[self.n_ids:end] = ids
        self.n_words, self.n_ids = words, end
        return places

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or NONE where the pair can't be merged."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NONE)

    def merge(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
              size: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words of at most ``size`` bytes, and how many each word has.

        Arrays have a line for each position (or node) and a column for each word.  The line
        ``size`` stands for both ends of a word, where nothing can be merged.
        """
        n, at, bits = len(starts), np.arange(size + 1)[:, None], size.bit_length() - 1
        raw = words[np.minimum(starts + at, len(words) - 1)]
        wide = np.int32 if size < 1 << 15 else np.int64
        none = np.iinfo(wide).max
        ends = at == lengths - 1
        symbols = np.where(at < lengths, np.where(ends, self.last[raw], self.inner[raw]), -1)
        following = np.where(at + 1 < lengths, at + 1, size)
        before = np.broadcast_to(np.where(at > 0, at - 1, size), (size + 1, n)).copy()
        tree = np.full((2 * size + 1, n), none, wide)
        found = self.byte_ranks[ends[1:].view(np.uint8), raw[:-1], raw[1:]]
        tree[size:-1] = np.where((at[1:] < lengths) & (found < NONE), found.astype(wide) * size + at[:-1], none)

        def refresh(width: int = size) -> None:
            while width > 1:
                width //= 2
                np.minimum(tree[2 * width:4 * width:2], tree[2 * width + 1:4 * width:2], out=tree[width:2 * width])

        refresh()
        symbol, after, prior, node = (a.reshape(-1) for a in (symbols, following, before, tree))
        rows = np.arange(n)
        while True:
            best = tree[1, rows]
            open_ = best < none
            rows, best = rows[open_], best[open_]
            if not len(rows):
                break
            i, new = best & (size - 1), self.merged[best >> bits]
            here = i * n + rows
            j = after[here]
            there = j * n + rows
            k, p = after[there], prior[here]
            behind, ahead = k * n + rows, p * n + rows
            symbol[here], symbol[there] = new, -1
            after[here], prior[behind] = k, i
            node[there + size * n] = none
            right, left = self.ranks(new, symbol[behind]), self.ranks(symbol[ahead], new)
            node[here + size * n] = np.where(right < NONE, right.astype(wide) * size + i, none)
            node[ahead + size * n] = np.where(left < NONE, left.astype(wide) * size + p, none)
            if size <= WHOLE_TREES:
                refresh()
                continue
            row, changed = np.tile(rows, 3), np.concatenate((i, j, np.minimum(p, size - 1))) + size
            while changed[0] > 1:
                changed >>= 1
                below = 2 * changed * n + row
                node[changed * n + row] = np.minimum(node[below], node[below + n])
        kept = symbols.T >= 0
        return symbols.T[kept].astype(np.int32), kept.sum(1)

    def learn(self, words: list[str]) -> None:
        """Encode words that the cache lacks."""
        raw = [w.encode("utf-8", "replace") for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b"".join(raw), np.uint8)
        sizes = np.left_shift(1, np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64))
        for size in np.unique(sizes).tolist():
            chosen = np.nonzero(sizes == size)[0]
            step = max(1, SYMBOLS // size)
            done = [self.merge(flat, starts[part], lengths[part], size)
                    for part in (chosen[k:k + step] for k in range(0, len(chosen), step))]
            places = self.store(np.concatenate([ids for ids, _ in done]), np.concatenate([n for _, n in done]))
            self.known.update(zip([words[k] for k in chosen.tolist()], places.tolist()))

    def places(self, words: list[str]) -> np.ndarray:
        """Places in the store of words as the pre-tokeniser splits them, encoding new ones."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = set(words).difference(self.known)
        for token in new & self.special.keys():
            self.known[token] = int(self.store(np.array([self.special[token]]), np.ones(1, np.int64))[0])
        if self.words and " " in new:
            self.known[" "] = int(self.store(np.zeros(0, np.int64), np.zeros(1, np.int64))[0])
        if new := list(new.difference(self.known)):
            self.learn(new)
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def split_unit(self, unit: str) -> list[str]:
        """The words of a stretch and the space before it, if the vocabulary has words with a space."""
        if unit.isascii():
            if unit.isalpha():
                return [" " + unit]
            if unit[:-1].isalpha() and unit[-1:] in ".,;:!?":
                return [" " + unit[:-1], unit[-1]]
        return self.pattern.findall(" " + unit)

    def learn_units(self, units: str) -> np.ndarray:
        """Encode stretches that each end in a space; returns their places in the store."""
        if self.words:
            # All are split in one go.  The spaces between them stay, as words without ids.
            at = self.places(self.split_stretches.findall(self.normal(units)))
            ends = np.flatnonzero(at == self.known[" "]) + 1
        else:
            split = [self.split_unit(u) for u in units.split(" ")[:-1]]
            at = self.places([w for words in split for w in words])
            ends = np.cumsum([len(words) for words in split])
        n_words = np.diff(ends, prepend=0)
        # A stretch that is one word shares the place of that word.
        places = at[ends - n_words]
        many = np.flatnonzero(n_words > 1 + self.words)
        own = at[ragged(ends[many] - n_words[many], n_words[many])]
        sums = np.concatenate(([0], np.cumsum(self.lengths[own])))
        lengths = np.diff(sums[np.concatenate(([0], np.cumsum(n_words[many])))])
        places[many] = self.store(self.ids[ragged(self.starts[own], self.lengths[own])], lengths)
        return places

    def words_of(self, text: str) -> list[str]:
        """The words of a text; special tokens stand for themselves."""
        parts = self.split_special.split(text) if self.split_special and "<|" in text else [text]
        return [w for part in parts
                for w in ([part] if part in self.special else self.pattern.findall(self.normal(part)))]

    def unit_places(self, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the stretches of ``raw``, and which of them can't be encoded on their own.

        A stretch is known by a 64-bit hash, so only new ones are split into words.
        """
        key = stretch_keys(raw, starts, ends)
        slot = (key >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at = self.place[slot]
        new = np.nonzero(self.seen[slot] != key)[0]
        if len(new):
            _, first, back = np.unique(key[new], return_index=True, return_inverse=True)
            first = new[first]
            data = np.frombuffer(raw + b" ", np.uint8)
            units = data[ragged(starts[first], ends[first] - starts[first] + 1)].tobytes().decode()
            places = self.learn_units(units)
            if not self.words:
                odd = np.array([not u or u[0].isspace() or u[-1].isspace() for u in units.split(" ")[:-1]])
                places[odd] = -1
            self.seen[slot[first]], self.place[slot[first]] = key[first], places
            at[new] = places[back]
        return at, at < 0

    def normal(self, text: str) -> str:
        if not self.words:
            return text
        text = unicodedata.normalize("NFC", text)
        return "".join(map(str.lower, text)) if "Σ" in text else text.lower()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and how many each text has."""
        if self.n_ids > CACHED_IDS:
            self.forget()
        whole = np.array([not t or "<|" in t for t in texts])
        raw = [b"" if w else t.encode("utf-8", "replace") for t, w in zip(texts, whole)]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        begins = np.cumsum(sizes + 1) - sizes - 1
        joined = b" ".join(raw)
        gaps = np.nonzero(np.frombuffer(joined, np.uint8) == 32)[0]
        starts = np.concatenate(([0], gaps + 1))
        ends = np.append(gaps, len(joined))
        at, odd = self.unit_places(joined, starts, ends)
        first = np.searchsorted(starts, begins)
        counts = np.diff(np.append(first, len(starts)))
        # White space beside a space belongs to one run with it, so such texts are split as a whole.
        odd[first] = False
        whole |= np.logical_or.reduceat(odd, first)
        # The first stretch of a text has no space before it.
        heads = [self.words_of(t if w else joined[s:e].decode("utf-8", "replace"))
                 for t, w, s, e in zip(texts, whole.tolist(), starts[first].tolist(), ends[first].tolist())]
        whole |= np.array([bool(t) and t[0] == " " for t in texts])
        heads = [self.words_of(t) if w else words for t, w, words in zip(texts, whole.tolist(), heads)]
        head_at = self.places([w for words in heads for w in words])
        n_heads = np.array([len(words) for words in heads], np.int64)
        n_units = np.where(whole, 0, counts - 1)
        ends = np.cumsum(n_heads + n_units)
        order = np.empty(int(ends[-1]), np.int64)
        order[ragged(ends - n_heads - n_units, n_heads)] = head_at
        order[ragged(ends - n_units, n_units)] = at[ragged(first + 1, n_units)]
        lengths = self.lengths[order]
        bounds = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], ends))]
        return self.ids[ragged(self.starts[order], lengths)], np.diff(bounds)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of token ids; bytes that aren't UTF-8 are replaced."""
        at = ragged(self.piece_starts[ids], self.piece_lengths[ids])
        return self.piece_bytes[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The tokeniser file at ``path``, read once in each process."""
    return Vocabulary(path)


def encode(text: Column, path: str) -> Column:
    """Token ids (array of int) of a text column; a null or empty text has none.

    Whole texts are encoded.  Special tokens of the file that occur in a text
    become their own ids, and none are added.
    """

    @F.pandas_udf("array<int>")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = vocabulary(path)
        for texts in batches:
            out: list[np.ndarray] = []
            for chunk in text_chunks(texts.tolist()):
                ids, counts = vocab.encode(chunk)
                out += np.split(ids, np.cumsum(counts)[:-1])
            yield pd.Series(out, dtype=object)

    return token_ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text of an array of token ids, special tokens included; null stays null."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocab = vocabulary(path)
        for rows in batches:
            yield pd.Series([None if r is None else vocab.decode(np.asarray(r, np.int64)) for r in rows],
                            dtype=object)

    return text(ids)
