"""Whole documents as token ids of a public tokenizer."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


#: Letters of the Latin blocks, which are composed already and have one lower-case letter each (so not U+0130).
LETTERS = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}"
#: ASCII punctuation that the tokenizer splits from a letter before it. Apostrophes start contractions.
MARKS = r"!#$%&*+,\-./:;=?@^_|~"


def _places(words: pa.Array, known: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Where distinct ``words`` are in ``known`` followed by the new ones among them, and those new ones."""
    at = pc.index_in(words, value_set=known)
    missing = pc.is_null(at)
    new = words.filter(missing)
    return pc.replace_with_mask(at, missing, pa.array(np.arange(len(known), len(known) + len(new)), pa.int32())), new


def _joined(parts: pa.Array, whole: pa.ListArray) -> pa.Array:
    """``parts``, one for each value in the lists of ``whole``, put together list by list."""
    return pc.binary_join(pa.ListArray.from_arrays(whole.offsets, parts), pa.scalar(b"", parts.type))


class WordEncoder:
    """Ids of whole texts, put together from the ids of their words.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its words in turn; each word is encoded once. Words
    and ids are kept in Arrow arrays (ids as little-endian unsigned 32-bit integers).
    When there are ``max_words`` words, only those that are used again stay.
    """

    def __init__(self, path: str, max_words: int = 300_000) -> None:
        self.tokenizer, self.max_words = Tokenizer.from_file(path), max_words
        self.words = self.older = pa.array([], pa.large_string())
        self.ids = self.older_ids = pa.array([], pa.large_binary())
        self.letters = Tokenizer.from_file(path)  # for words in plain lower-case letters, which need no normalising
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def __len__(self) -> int:
        return len(self.words)

    def learn(self, words: pa.Array) -> pa.Array:
        """The ids of new words."""
        simple = pc.match_substring_regex(words, f"^[{LETTERS}]+$")
        letters, other = pc.utf8_lower(words.filter(simple)), words.filter(pc.invert(simple))
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array([*range(0, len(letters), 256), len(letters)], pa.int32()), letters), pa.scalar(" ", letters.type)).to_pylist()
        ids = np.concatenate([np.empty(0, "<u4"), *(np.array(e.ids, "<u4") for e in self.letters.encode_batch_fast(lines, add_special_tokens=False))])
        ends = np.append(0, 4 * (np.flatnonzero(self.ends_word[ids]) + 1))
        found = pa.Array.from_buffers(pa.large_binary(), len(letters), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        others = [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(other.to_pylist(), add_special_tokens=False)]
        order = np.argsort(~simple.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([found, pa.array(others, pa.large_binary())]).take(pa.array(np.argsort(order)))

    def ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words, new ones included."""
        if len(self) > self.max_words:
            self.older, self.older_ids = self.words, self.ids
            self.words, self.ids = self.words[:0], self.ids[:0]
        at, new = _places(words, self.words)
        older_at, unseen = _places(new, self.older)
        new_ids = pa.concat_arrays([self.older_ids, self.learn(unseen)]).take(older_at)
        self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, new_ids])
        return self.ids.take(at)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of UTF-8 texts.

        A-Z are lowered first, as the tokenizer does anyway, except beside a special
        token's name. Punctuation after a word's last letter is a token run of its own.
        """
        whole = pa.array([t or b"" for t in texts], pa.large_binary()).cast(pa.large_string())
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(whole, "<|"), whole, pc.ascii_lower(whole)))
        words = split.flatten().dictionary_encode()
        split_words = pc.ascii_split_whitespace(pc.replace_substring_regex(words.dictionary, f"([{LETTERS}])([{MARKS}]+)$", r"\1 \2"))
        parts = split_words.flatten().dictionary_encode()
        word_ids = _joined(self.ids_of(parts.dictionary).take(parts.indices), split_words)
        return _joined(word_ids.take(words.indices), split).to_pylist()


@lru_cache(maxsize=1)
def encoder(path: str, max_words: int = 300_000) -> WordEncoder:
    """One encoder per worker process, which keeps its words from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path, max_words)
