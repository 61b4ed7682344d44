"""Token ids of whole texts with a public vocabulary, remembering the ids of words seen before."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Words whose ids a worker remembers before it starts anew, with the former ones at hand.
MOST_WORDS = 500_000
WORD_VOCABULARY = "word_bpe_49k.json"

# Byte-level vocabularies write each byte as a visible character: itself where
# Latin-1 has one, else the next free one from U+0100 on. Spaces stay, as they part words.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = np.arange(256, dtype="<u4")
_BYTE_LETTERS[[b for b in range(256) if b not in _VISIBLE]] = np.arange(256, 512 - len(_VISIBLE))
_BYTE_LETTERS[32] = 32


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space.

    No token of such a vocabulary spans white space, so a text's ids are those
    of its space-separated words in turn, and each word is encoded once. Words
    of Latin letters go straight to the vocabulary's merges, as the tokenizer
    would hand them on after its own clean-up; all others pass the tokenizer.
    The vocabulary has to mark the last token of a word with a suffix.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.merges.get_vocab()
        #: Whether a token ends a word.
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(self.merges.model.end_of_word_suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}
        #: Words of Latin letters without a mark. Others don't read alike with and without one.
        self.bare: dict[bytes, bytes] = {}
        self.marks = dict(zip((b".", b","), self._whole([b".", b","]), strict=True))

    def _whole(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        ids, of = np.array(found.ids, "<u4").tobytes(), np.array(found.word_ids, np.int64)
        ends = [0, *(np.searchsorted(of, np.arange(len(words)), side="right") * 4).tolist()]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _merged(self, words: Iterable[bytes]) -> list[bytes]:
        """Ids of cleaned words of Latin letters, straight from the merges."""
        letters = _BYTE_LETTERS[np.frombuffer(b" ".join(words), np.uint8)].tobytes().decode("utf-32-le")
        (found,) = self.merges.encode_batch_fast([letters], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = [0, *(4 * np.flatnonzero(self.last[ids]) + 4).tolist()]
        data = ids.tobytes()
        return [data[a:b] for a, b in pairwise(ends)]

    def _learn(self, words: list[bytes]) -> None:
        """Add new words to the known ones. Words of Latin letters may have one full stop or comma at their end."""
        fresh: dict[bytes, bytes] = {}
        latin, stems, other = [], [], []
        for word in words:
            stem = (word[:-1] if word[-1:] in self.marks else word).lower()
            if stem not in self.bare and stem not in fresh:
                clean = stem if stem.isalpha() else _clean_letters(stem)
                if clean is None:
                    other.append(word)
                    continue
                fresh[stem] = clean
            latin.append(word)
            stems.append(stem)
        if fresh:
            self.bare.update(zip(fresh, self._merged(fresh.values()), strict=True))
        for word, stem in zip(latin, stems, strict=True):
            self.known[word] = self.bare[stem] + self.marks.get(word[-1:], b"")
        for at in range(0, len(other), 10_000):
            part = other[at : at + 10_000]
            self.known.update(zip(part, self._whole(part), strict=True))

    def encode(self, texts: Iterable[bytes | None]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian unsigned 32-bit integers; null is empty."""
        whole = pa.array([text or b"" for text in texts], pa.large_binary()).cast(pa.large_string())
        split = pc.ascii_split_whitespace(whole)
        places = split.flatten().dictionary_encode()
        words = places.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > MOST_WORDS:
            self.known, self.before, self.bare = {}, self.known, {}
        ids = [*map(self.known.get, words)]
        new = [i for i, known in enumerate(ids) if known is None]
        if self.before:
            self.known.update((words[i], self.before[words[i]]) for i in new if words[i] in self.before)
        self._learn([words[i] for i in new if words[i] not in self.known])
        for i in new:
            ids[i] = self.known[words[i]]
        joined = pa.array(ids, pa.large_binary()).take(places.indices)
        _, ends, data = joined.buffers()
        at = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(data)
        return [bytes(data[a:b]) for a, b in pairwise(at)]


def _clean_letters(word: bytes) -> bytes | None:
    """A word of Latin letters as the tokenizer's clean-up leaves it; None for others."""
    text = word.decode()
    if not text.isalpha() or max(text) >= "\u0250":
        return None
    clean = unicodedata.normalize("NFC", text).lower()
    return clean.encode() if clean.isalpha() else None


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each vocabulary file and worker process."""
    return WordEncoder(path)


def vocabulary_path(name: str = WORD_VOCABULARY) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
