"""Token ids of whole texts, calling the tokenizers library once per distinct chunk.

Natural text repeats its words, so a worker keeps the ids of the chunks it has
seen. A chunk is a stretch of text that no token crosses:

* WORDS, for tokenizers that drop white space: what stands between spaces or
  line ends;
* SPACED, for byte-level tokenizers that keep white space: a word with one
  leading space, the punctuation behind it, or a run of white space.

The ids equal those of encoding each text in one call.
"""

from __future__ import annotations

import os
import re
import string
import sys
from array import array
from collections.abc import Iterable, Iterator

import numpy as np

WORDS = "words"
SPACED = "spaced"

# White space as the tokenizers' patterns know it (Unicode White_Space).
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Plain letters, and the punctuation that may follow them up to the next space, are tokenized apart.
_LETTERS, _STOPS = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?"
_WORD = rf" ?[{_LETTERS}]+(?![^ \n{_STOPS}])|[{_STOPS}]+(?![^ \n])"
_SPACED = re.compile(f"{_WORD}| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Between two characters that aren't white space, a single space starts a chunk.
_CUT = re.compile(r"(?<=\S) (?=\S)")

# ASCII punctuation but the apostrophe, which may belong to the letters behind it.
_PUNCTUATION = "".join(c for c in string.punctuation if c != "'")

# Characters handled at a time, and chunks remembered by a worker, of up to LONG characters: they bound its memory.
SLICE = 1 << 18
REMEMBERED = 500_000
LONG = 64


class ChunkEncoder:
    """Encodes texts with one tokenizer, remembering the ids of distinct chunks."""

    def __init__(self, tokenizer_json: str, chunks: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        normalizer = self._tokenizer.normalizer
        # Letters that become a letter and a mark when normalised; the mark joins the punctuation behind it.
        letters = [c for c in map(chr, range(128, sys.maxunicode)) if c.isalpha()] if normalizer else []
        self._broken = {c for c in letters if not normalizer.normalize_str(c).isalpha()}
        self._words = chunks == WORDS
        # A byte-level token has a character per byte of text.
        vocabulary = {} if self._words else self._tokenizer.get_vocab()
        self._n_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=np.int64)
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("(" + "|".join(added) + ")") if added else None
        self._known: dict[str, bytes] = {}
        self._passing: list[str] = []

    def _slices(self, text: str) -> Iterator[str]:
        """`text` cut where chunks end: around added tokens, and into stretches of about SLICE characters."""
        parts = self._added.split(text) if self._added and self._added.search(text) else [text]
        for part in parts:
            at = 0
            while at < len(part):
                cut = _CUT.search(part, at + SLICE)
                end = cut.start() if cut else len(part)
                yield part[at:end]
                at = end

    def chunks(self, text: str) -> Iterator[list[str]]:
        """The chunks of `text` in order, a list per slice."""
        for part in self._slices(text):
            yield part.replace("\n", " ").split(" ") if self._words else _SPACED.findall(part)

    def learn(self, chunks: Iterable[str]) -> dict[str, bytes]:
        """The memory of chunk ids, as little-endian 32-bit integers, holding all of `chunks` until the next call."""
        known, broken = self._known, self._broken
        for c in self._passing:
            known.pop(c, None)
        chunks = set(chunks)
        new = chunks.difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = chunks
        self._passing = [c for c in new if len(c) > LONG]
        if self._words:
            # A word and the punctuation behind it are tokenized apart, so most new chunks are a word seen before.
            parts = {c: (stem, c[len(stem) :]) for c in new if (stem := c.rstrip(_PUNCTUATION)).isalpha() and (stem.isascii() or broken.isdisjoint(stem))}
            words = [s for s in {s for s, _ in parts.values()} if s not in known]
            rest = [c for c in {c for c in new if c not in parts} | {tail for _, tail in parts.values()} if c not in known]
            self._passing += [s for s in words if len(s) > LONG]
            known.update(self._encode_words(words))
        else:
            parts, spaced = {}, [c for c in new if c[0] == " " and not c.isspace()]
            rest = new.difference(spaced)
            known.update(self._encode_spaced(spaced))
        known.update(self._encode_each(list(rest)))
        known.update([(c, known[stem] + known[tail]) for c, (stem, tail) in parts.items() if tail])
        return known

    def _encode_each(self, chunks: list[str]) -> list[tuple[str, bytes]]:
        encoded = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return [(c, array("I", e.ids).tobytes()) for c, e in zip(chunks, encoded)]

    def _encode_words(self, words: list[str]) -> list[tuple[str, bytes]]:
        """Chunks of letters alone, encoded as one text; the library tells which word an id belongs to."""
        if not words:
            return []
        encoded = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, word = np.array(encoded.ids, dtype="<u4"), np.array(encoded.word_ids, dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(word)) + 1).tolist(), len(ids)]
        if len(cuts) != len(words) + 1:  # some letters become more than one word when normalised
            return self._encode_each(words)
        data = ids.tobytes()
        return [(w, data[4 * a : 4 * b]) for w, a, b in zip(words, cuts, cuts[1:])]

    def _encode_spaced(self, chunks: list[str]) -> list[tuple[str, bytes]]:
        """Chunks with a leading space, encoded as one text; the bytes that the tokens cover tell where a chunk ends."""
        if not chunks:
            return []
        (encoded,) = self._tokenizer.encode_batch_fast(["".join(chunks)], add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4")
        covered = np.cumsum(self._n_bytes[ids])
        ends = np.cumsum([len(c) if c.isascii() else len(c.encode()) for c in chunks])
        last = np.searchsorted(covered, ends)
        if last[-1] != len(ids) - 1 or (covered[last] != ends).any():  # a normalizer has changed the text
            return self._encode_each(chunks)
        data, cuts = ids.tobytes(), [0, *(4 * last + 4).tolist()]
        return [(c, data[a:b]) for c, a, b in zip(chunks, cuts, cuts[1:])]

    def encode(self, text: str | None) -> bytes:
        """The ids of `text` as little-endian 32-bit integers; none for null."""
        out = []
        for chunks in self.chunks(text or ""):
            known = self.learn(chunks)
            out.append(b"".join(map(known.__getitem__, chunks)))
        return b"".join(out)


_encoders: dict[tuple[int, str], ChunkEncoder] = {}


def encoder(tokenizer_json: str, chunks: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer; its memory lasts over tasks."""
    key = (hash(tokenizer_json), chunks)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(tokenizer_json, chunks)
    return _encoders[key]
