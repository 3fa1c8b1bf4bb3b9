"""Exact, cached byte-level BPE encoding of whole texts.

A byte-level BPE tokenizer never merges across a single space that stands
between two visible characters.  Such places are *safe cuts*: the pieces between
them are encoded independently and their ids joined, with the result the
tokenizers library gives for the whole text.

:func:`encode_texts` adds content-defined reuse on top.  A rolling hash cuts a
text into chunks wherever the last bytes hash to a fixed pattern, so documents
that share a passage share its chunks.  A cut may fall inside a token; the stretch
around it is then encoded anew, widened on both sides until it ends at safe cuts,
where the chunk's own ids and those of the whole text agree.  Chunks met before
are not encoded again.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluice.llm.rolling import RollingHash

#: Cached pieces per Python worker: words (a few dozen bytes each) and chunks (about a kilobyte each).
MAX_CACHED_WORDS = 300_000
MAX_CACHED_CHUNKS = 15_000
#: A chunk ends where the hash of its last 16 bytes has eight zero bits: every 256 bytes on average.
CHUNK_WINDOW, CHUNK_BITS = 16, 8
#: Bytes encoded at a time; a longer single text is still encoded whole.
SLICE_BYTES = 4 << 20


#: How byte-level tokenizers split a text into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _visible_before() -> np.ndarray:
    """Bytes that, as the last byte of an ASCII character, are not white space or control characters."""
    ok = np.zeros(256, dtype=bool)
    ok[0x21:0x7F] = True
    return ok


_ASCII_VISIBLE = _visible_before()
#: First bytes of characters that cannot be white space (U+0085, U+00A0, U+1680, U+2000.., U+3000 start with C2, E1, E2, E3).
_LEAD_VISIBLE = _ASCII_VISIBLE.copy()
_LEAD_VISIBLE[0xC3:0xE0] = True
_LEAD_VISIBLE[0xE4:0xF5] = True


#: The same as sets, for single words.
_LEADS, _ENDS = frozenset(np.flatnonzero(_LEAD_VISIBLE).tolist()), frozenset(np.flatnonzero(_ASCII_VISIBLE).tolist())
#: Marks that start a new token after a letter; not the apostrophe (contractions) nor the marks of special tokens.
_MARKS = np.zeros(256, dtype=bool)
_MARKS[list(b"!\"#$%&()*+,-./:;=?@\n")] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True


def word_cuts(data: np.ndarray) -> np.ndarray:
    """:func:`safe_cuts` and the places between an ASCII letter and a following mark or line end."""
    marks = np.flatnonzero(_LETTER[data[:-1]] & _MARKS[data[1:]]) + 1
    return np.concatenate([safe_cuts(data), marks])


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Positions of single spaces between two characters that are surely visible."""
    at = np.flatnonzero(data == 0x20)
    at = at[(at >= 2) & (at + 1 < len(data))]
    before = data[at - 1]
    two_bytes = (before >= 0x80) & (data[at - 2] >= 0xC3) & (data[at - 2] < 0xE0)
    return at[(_ASCII_VISIBLE[before] | two_bytes) & _LEAD_VISIBLE[data[at + 1]]]


class BpeEncoder:
    """One tokenizer file with its caches; make one per Python worker with :func:`encoder`.

    New words are encoded together: many joined by safe cuts are one text, whose ids are
    dealt out by the byte lengths of the tokens.  That text goes through tiktoken, which
    gives the same ids several times faster when the vocabulary lists tokens in merge
    order; words that hold a special token or no safe cut go through tokenizers.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["pre_tokenizer"].get("type") != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space") or spec["normalizer"]:
            raise ValueError("only plain byte-level BPE tokenizers can be cut at spaces")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [t["content"].encode() for t in spec["added_tokens"]]
        letters = _byte_letters()
        vocab = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t.encode() not in self._special}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][m] for m in merged]
        self._quick = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocab, special_tokens={}) if order == sorted(order) else None
        self._sizes = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        self._sizes[list(vocab.values())] = [len(t) for t in vocab]
        self._words: dict[bytes, bytes] = {}
        self._chunks: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, reuse_chunks: bool = False) -> pa.LargeListArray:
        """Token ids of each text; null counts as empty.  ``reuse_chunks`` keeps whole chunks, not only words."""
        parts, begin = [], 0
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        while begin < len(texts):
            done = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
            data, bounds = text_bytes(texts.slice(begin, end - begin))
            parts.append(self._encode_chunks(data, bounds) if reuse_chunks else self._encode_words(data, bounds))
            begin = end
        return pa.concat_arrays(parts) if parts else _lists(np.zeros(1, np.int64), np.zeros(0, np.uint32))

    def _encode_chunks(self, data: np.ndarray, bounds: np.ndarray) -> pa.LargeListArray:
        safe = safe_cuts(data)
        hashes = RollingHash(data).windows(CHUNK_WINDOW)
        chunk_ends = np.flatnonzero(hashes >> np.uint64(64 - CHUNK_BITS) == 0) + CHUNK_WINDOW
        # The stretch around each chunk end, out to the nearest safe cut on either side, is encoded on its own.
        after = np.searchsorted(safe, chunk_ends)
        joins = np.concatenate([safe[after[after > 0] - 1], safe[after[after < len(safe)]]])
        at, first = _cut(data, bounds, joins)

        def encode_new(chunks: list[bytes]) -> list[bytes]:
            ids = self._encode_words(*text_bytes(pa.array(chunks, pa.large_binary())))
            return _split(ids.values.to_numpy().tobytes(), ids.offsets.to_numpy() * 4)

        return _regroup(_lookup(data, at, self._chunks, MAX_CACHED_CHUNKS, encode_new), first)

    def _encode_words(self, data: np.ndarray, bounds: np.ndarray) -> pa.LargeListArray:
        at, first = _cut(data, bounds, word_cuts(data))
        return _regroup(_lookup(data, at, self._words, MAX_CACHED_WORDS, self._encode_new), first)

    def _encode_new(self, words: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(words)
        whole = b"\n".join(words)
        plain = self._quick is not None and not any(t in whole for t in self._special)
        joined = [i for i, w in enumerate(words) if plain and w[0] == 0x20 and len(w) > 1 and w[1] in _LEADS and w[-1] in _ENDS]
        if joined:
            ids = np.array(self._quick.encode_ordinary(b"".join([words[i] for i in joined]).decode()), dtype="<u4")
            ends = np.cumsum([len(words[i]) for i in joined])
            cuts = np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1
            for i, found in zip(joined, _split(ids.tobytes(), np.concatenate([[0], cuts * 4]))):
                out[i] = found
        rest = [i for i, found in enumerate(out) if not found]
        encoded = self._tokenizer.encode_batch([words[i].decode() for i in rest], add_special_tokens=False)
        for i, e in zip(rest, encoded):
            out[i] = np.array(e.ids, dtype="<u4").tobytes()
        return out


def _lookup(data: np.ndarray, at: np.ndarray, cache: dict, limit: int, encode) -> pa.LargeListArray:
    """Ids of each piece of ``data`` between the positions ``at``, encoding only distinct pieces that the cache lacks."""
    pieces = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    _, ends, values = coded.dictionary.buffers()
    distinct = _split(values.to_pybytes() if values else b"", np.frombuffer(ends, np.int64)[: len(coded.dictionary) + 1])
    ids = [cache.get(p) for p in distinct]
    new = [i for i, found in enumerate(ids) if found is None]
    if new:
        if len(cache) + len(new) > limit:
            cache.clear()
        for i, encoded in zip(new, encode([distinct[i] for i in new])):
            ids[i] = encoded
            if len(cache) < limit:
                cache[distinct[i]] = encoded
    ends = np.zeros(len(ids) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4, out=ends[1:])
    return _lists(ends, np.frombuffer(b"".join(ids), dtype="<u4")).take(coded.indices)


def _split(data: bytes, ends: np.ndarray) -> list[bytes]:
    ends = ends.tolist()
    return [data[a:b] for a, b in zip(ends, ends[1:])]


class BpeDecoder:
    """Texts from ids: the bytes of each token, joined."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        letters = _byte_letters()
        self._bytes = pa.array(
            [
                special[i] if i in special else bytes(letters[c] for c in tokenizer.id_to_token(i))
                for i in range(tokenizer.get_vocab_size(with_added_tokens=True))
            ],
            pa.large_binary(),
        )

    def decode(self, ids: pa.LargeListArray) -> list[bytes]:
        """UTF-8 of each decoded text; bytes that form no character become U+FFFD, as in the library."""
        joined = self._bytes.take(pa.array(ids.values.to_numpy().astype(np.int64)))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[: len(joined) + 1] if len(joined) else np.zeros(1, np.int64)
        data = joined.buffers()[2].to_pybytes() if len(joined) else b""
        ends = offsets[ids.offsets.to_numpy() - ids.offsets[0].as_py()].tolist()
        return [data[a:b].decode("utf-8", "replace").encode() for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> BpeEncoder:
    return BpeEncoder(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> BpeDecoder:
    return BpeDecoder(path)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and the bounds of each text in it; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def _lists(ends: np.ndarray, ids: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(ids, pa.uint32()))


def _cut(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that part the texts into pieces at ``cuts`` (no empty ones), and the index of each text's first."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[cuts] = True
    inside[bounds] = True
    at = np.flatnonzero(inside).astype(np.int64)
    return at, np.searchsorted(at, bounds)


def _regroup(pieces: pa.LargeListArray, first: np.ndarray) -> pa.LargeListArray:
    """One id list per text from the id lists of its pieces."""
    ends = pieces.offsets.to_numpy()
    return _lists(ends[first], pieces.values.to_numpy())
