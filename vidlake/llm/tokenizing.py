"""Token ids of whole texts with a tokenizer file, for use inside Spark tasks."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from vidlake.llm.words import split_words, spread

MEMO_WORDS = 600_000
_WORDS_A_LIST = 1_000
_PROBE = ("The", "end,", "wasn't", "Été", "12.5", "(a)", "x_y", "世界")


class TextEncoder:
    """Encode texts with a file of the tokenizers library.

    When the tokenizer treats words apart from each other, whatever white space
    lies between them, each distinct word is encoded once and remembered (up to
    ``MEMO_WORDS`` words, which bounds memory), and a comma or full stop behind a word
    counts as a word of its own; other tokenizers get whole texts.
    Strings of special tokens inside a text are encoded as the tokenizer file says,
    or as ordinary text with ``plain_specials``.
    """

    def __init__(self, path: str, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.memo: dict[str, bytes] = {}
        parts = list(chain.from_iterable(self._ids(_PROBE)))
        self.by_word = all(parts == self._ids([space.join(_PROBE)])[0] for space in (" ", "\n", " \t "))
        self.by_word &= self._ids(["end,", "Été."]) == self._ids(["end ,", "Été ."])
        self.ignores_case = self._ids([ascii_uppercase, *_PROBE[:2]]) == self._ids([ascii_lowercase, *map(str.lower, _PROBE[:2])])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last_of_word = None  # for each id, whether it ends a word, where the tokenizer marks that
        if suffix:
            size = self.tokenizer.get_vocab_size()
            self.last_of_word = np.fromiter(((self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(size)), bool, size)

    def _ids(self, texts) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all ids (uint32) and each text's start among them, with the end at last."""
        if not self.by_word:
            ids = self._ids(t or "" for t in texts.to_pylist())
            starts = np.cumsum([0, *map(len, ids)])
            return np.fromiter(chain.from_iterable(ids), np.uint32, int(starts[-1])), starts
        words = split_words(texts)
        if not len(words.codes):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        table, lengths = self._encode_words(words.vocabulary)
        places = np.cumsum(lengths) - lengths
        per_word = lengths[words.codes]
        ids = np.frombuffer(b"".join(table), "<u4")[spread(places[words.codes], per_word)]
        return ids, np.concatenate(([0], np.cumsum(per_word)))[words.starts]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text; the ids themselves are not put together."""
        if not self.by_word:
            return np.diff(self.encode(texts)[1])
        words = split_words(texts)
        if not len(words.codes):
            return np.zeros(len(texts), np.int64)
        lengths = self._encode_words(words.vocabulary)[1]
        return np.diff(np.concatenate(([0], np.cumsum(lengths[words.codes])))[words.starts])

    def _encode_words(self, words: list[str]) -> tuple[list[bytes], np.ndarray]:
        """Each word's ids as bytes, and their number."""
        memo = self.memo
        table = [memo.get(w) for w in words]
        missing = [i for i, ids in enumerate(table) if ids is None]
        stems = {i: words[i][:-1] for i in missing if words[i][-1:] in (",", ".") and self._ends_in_letter(words[i][:-1])}
        new = list({stems.get(i, words[i]) for i in missing}.union(",." if stems else ()) - memo.keys())
        fresh = dict(zip(new, self._encode_apart(new), strict=True))
        for i in missing:
            stem = stems.get(i)
            table[i] = fresh[words[i]] if stem is None else self._known(fresh, stem) + self._known(fresh, words[i][-1])
        for word, ids in fresh.items():
            if len(memo) >= MEMO_WORDS:
                break
            memo[word] = ids
        return table, np.fromiter(map(len, table), np.int64, len(table)) // 4

    def _ends_in_letter(self, word: str) -> bool:
        """Whether a word is of letters and still ends in one when normalised; a mark at its end joins what follows."""
        if not word.isalpha() or word.isascii() or self.tokenizer.normalizer is None:
            return word.isalpha()
        return self.tokenizer.normalizer.normalize_str(word)[-1:].isalpha()

    def _encode_apart(self, words: list[str]) -> list[bytes]:
        """Ids of words; those of letters alone go through the tokenizer as lists, which is faster."""
        found: dict[str, bytes] = {}
        keys = [w.lower() if self.ignores_case and w.isascii() and w.isalpha() else w for w in words]
        plain = list({w for w in keys if w.isalpha()}) if self.last_of_word is not None else []
        for start in range(0, len(plain), _WORDS_A_LIST):
            part = plain[start : start + _WORDS_A_LIST]
            ids = np.array(self._ids([" ".join(part)])[0], "<u4")
            ends = (4 * np.flatnonzero(self.last_of_word[ids]) + 4).tolist()
            if len(ends) == len(part):  # else the tokenizer cuts one of them in two
                data = ids.tobytes()
                found.update((w, data[i:j]) for w, i, j in zip(part, [0, *ends], ends))
        rest = list(set(keys) - found.keys())
        found.update((w, np.array(ids, "<u4").tobytes()) for w, ids in zip(rest, self._ids(rest), strict=True))
        return [found[k] for k in keys]

    def _known(self, fresh: dict[str, bytes], word: str) -> bytes:
        ids = fresh.get(word)
        return self.memo[word] if ids is None else ids


def with_end(ids: np.ndarray, starts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` behind each text's ids."""
    return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


@lru_cache(maxsize=2)
def text_encoder(path: str, plain_specials: bool = False) -> TextEncoder:
    """The worker process's encoder; the tasks that it runs one after another share what is remembered."""
    return TextEncoder(path, plain_specials)
