"""Token ids of whole texts, encoding each distinct word once.

The word-level BPE vocabularies drop white space and never join characters
across it, so a text's ids are the ids of its words in order.  A batch of texts
is cut into words and dictionary-encoded by Arrow, each distinct word is looked
up in a cache that lives as long as the Python worker, and the ids are put
together with numpy.  Words of plain Latin letters are first cut by the
vocabulary's own pattern, so `word`, `Word` and `word,` share cache entries;
every other word goes through the tokenizer unchanged.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Cached words and word pieces per worker.
CACHE_ENTRIES = 600_000
#: New words that are encoded at a time; the tokenizer keeps much more than the ids of each.
ENCODED_WORDS = 4_000

# Characters whose lower case and composed form are single characters, so that
# Python and the tokenizer agree on them.
_SIMPLE = re.compile(r"[!-~À-ÖØ-öø-įı-ž]+")
# The vocabulary's own split pattern, for those characters.
_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class RecentIds:
    """Ids of the words that were used last, at most about CACHE_ENTRIES of them.

    Words are held in two generations.  When the new one has half of all entries,
    it becomes the old one, whose words are forgotten unless they were used since.
    """

    def __init__(self):
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def age(self) -> None:
        """Forget the old generation once the new one is full."""
        if len(self.new) > CACHE_ENTRIES // 2:
            self.new, self.old = {}, self.new

    def unknown(self, words: Iterable[str]) -> list[str]:
        """Those of `words`, all missing in the new generation, that the old one lacks too; the others move to the new one."""
        old, unknown = self.old, []
        for word in words:
            ids = old.get(word)
            if ids is None:
                unknown.append(word)
            else:
                self.new[word] = ids
        return unknown


class WordTokenizer:
    """Ids from a `tokenizers` file whose vocabulary drops white space.

    With `plain_specials`, a special token's text (such as an end-of-text mark)
    that occurs in a document is encoded as ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        self.piece = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = self.piece.encode_special_tokens = plain_specials
        self.piece.normalizer = normalizers.Sequence([])
        self.piece.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        #: Smallest unsigned type that holds every id.
        self.dtype = np.dtype("<u2" if self.whole.get_vocab_size() <= 1 << 16 else "<u4")
        #: Words and the pieces of words: a piece has the same ids as a word of the same text.
        self.words = RecentIds()

    def _encode_all(self, tokenizer, texts: list[str]) -> list[bytes]:
        code = "H" if self.dtype.itemsize == 2 else "I"
        return [
            array(code, e.ids).tobytes()
            for at in range(0, len(texts), ENCODED_WORDS)
            for e in tokenizer.encode_batch_fast(texts[at : at + ENCODED_WORDS], add_special_tokens=False)
        ]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words to the cache."""
        simple, cut, other = [], [], []
        for word in words:
            if _SIMPLE.fullmatch(word) and "<|" not in word:
                simple.append(word)
                cut.append((word.lower(),) if word.isalpha() else _PIECE.findall(word.lower()))
            else:
                # A special token's own text must reach the tokenizer in one part.
                other.append(word)
        self.words.new.update(zip(other, self._encode_all(self.whole, other)))
        held = self.words.new
        new = self.words.unknown({p for parts in cut for p in parts if p not in held})
        held.update(zip(new, self._encode_all(self.piece, new)))
        for word, parts in zip(simple, cut):
            held[word] = held[parts[0]] if len(parts) == 1 else b"".join([held[p] for p in parts])

    def _look_up(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """(ids of each distinct word, how many they are, the distinct word at each place, end offset of each text in words)."""
        self.words.age()
        texts = texts.fill_null("")
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            # The vocabulary is lower case; only a special token's text could tell the difference.
            texts = pc.ascii_lower(texts)
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.words.new.get, distinct))
        if None in found:
            self._learn(self.words.unknown([word for word, ids in zip(distinct, found) if ids is None]))
            found = list(map(self.words.new.__getitem__, distinct))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.dtype.itemsize
        counts = words.value_lengths().to_numpy(zero_copy_only=False)
        return found, sizes, coded.indices.to_numpy(), np.cumsum(counts)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        _, sizes, order, last = self._look_up(texts)
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        return np.diff(ends[last], prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in order, end offset of each text in them)."""
        found, sizes, order, last = self._look_up(texts)
        flat = np.frombuffer(b"".join(found), self.dtype)
        first = np.cumsum(sizes) - sizes
        lengths = sizes[order]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(first[order] - ends[:-1], lengths)
        return flat[at], ends[last]


@lru_cache(maxsize=2)
def word_tokenizer(path: str, plain_specials: bool = False) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return WordTokenizer(path, plain_specials)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
