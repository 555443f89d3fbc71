"""Exact token ids of many texts at once, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from blockwatch.llm.text_arrays import text_bytes, word_bounds

# More text at a time repeats more words; more remembered words take more memory (about 150 bytes each).
SLICE_BYTES = 2 << 20
CACHED_PIECES = 120_000
LONGEST_CACHED = 64
# White space that the byte-wise word search does not know, and the first bytes it can begin with.
_OTHER_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0  -     　]")
_SUSPICIOUS = np.zeros(256, dtype=bool)
_SUSPICIOUS[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[list(string.ascii_letters.encode())] = True


class TokenEncoder:
    """Encodes texts with a `tokenizers` file, adding no special tokens.

    Texts are cut into pieces, each a run of white space and the word after it. The tokenizers meant
    here, byte-level BPE and word BPE that drops white space, never form a token across such a cut,
    so a text's ids are those of its pieces. Each distinct piece is encoded once and remembered.
    Where the tokenizer parts punctuation from the letter before it, so do the pieces: a word is
    then the same piece at the end of a sentence as within one.
    A text with other white space than ASCII is a single piece, and so is one that names a special
    token: the library reads such a name as that token.
    """

    def __init__(self, spec: str, remembered: int = CACHED_PIECES):
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = {t["content"]: t["id"] for t in json.loads(spec).get("added_tokens") or [] if t["special"]}
        self.size = self.tokenizer.get_vocab_size()
        self.rare = self._rare_word()
        self.parting = self._parting_marks()
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def _each(self, pieces: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.uint32).tobytes() for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _rare_word(self) -> tuple[str, int] | None:
        """The vocabulary's last word that is a single token after a space, with that token's id."""
        vocabulary = self.tokenizer.get_vocab()
        for token in sorted(vocabulary, key=vocabulary.get, reverse=True):
            if word := re.search("[a-z]{4,}", token):
                ids = self.tokenizer.encode(f" {word[0]}", add_special_tokens=False).ids
                if len(ids) == 1:
                    return f" {word[0]}", ids[0]
        return None

    def _parting_marks(self) -> np.ndarray:
        """For each byte, whether it is an ASCII mark that the tokenizer parts from a letter before it."""
        parting, split = np.zeros(256, dtype=bool), self.tokenizer.pre_tokenizer
        for mark in string.punctuation if split else "":
            parting[ord(mark)] = all(len(split.pre_tokenize_str(x + mark)) > 1 for x in ("a", " a"))
        return parting

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece. Pieces that begin with white space are joined by a rare word, which costs
        far less than one call for each; its id marks where they end."""
        apart = [k for k, x in enumerate(pieces) if not (self.rare and x[0].isspace())]
        found = dict(zip(apart, self._each([pieces[k] for k in apart])))
        joined = [k for k in range(len(pieces)) if k not in found]
        groups = [joined[k:k + 50] for k in range(0, len(joined), 50)]
        texts = [self.rare[0].join([pieces[k] for k in group]) for group in groups]
        for group, e in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(e.ids, dtype=np.uint32)
            ends = (4 * np.flatnonzero(ids == self.rare[1])).tolist()
            if len(ends) != len(group) - 1:  # a piece holds the rare word itself
                found.update(zip(group, self._each([pieces[k] for k in group])))
                continue
            raw, start = ids.tobytes(), 0
            for k, end in zip(group, [*ends, len(raw)]):
                found[k] = raw[start:end]
                start = end + 4
        return [found[k] for k in range(len(pieces))]

    def _pieces(self, column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        raw, at = text_bytes(column)
        _, ends, first = word_bounds(raw, at)
        flagged = np.searchsorted(at, np.flatnonzero(_SUSPICIOUS[raw]), side="right") - 1
        whole = {k for k in np.unique(flagged).tolist() if _OTHER_SPACE.search(column[k].as_py())}
        for name in self.special:
            whole.update(np.flatnonzero(pc.match_substring(column, name).fill_null(False)).tolist())
        marks = np.flatnonzero(self.parting[raw[1:]] & _LETTER[raw[:-1]]) + 1
        if whole:
            marks = marks[~np.isin(np.searchsorted(at, marks, side="right") - 1, list(whole))]
        # A piece ends where its word does; the last piece of a text takes what follows it.
        inner = np.ones(len(ends), dtype=bool)
        inner[first[1:][np.diff(first) > 0] - 1] = False
        for k in whole:
            inner[first[k]:first[k + 1]] = False
        cut = np.zeros(len(raw) + 1, dtype=bool)
        cut[ends[inner]] = cut[marks] = cut[at] = True
        cuts = np.flatnonzero(cut)
        data = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(raw)))
        return data.dictionary_encode(), np.searchsorted(cuts, at)

    def _lookup(self, column: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        pieces, first = self._pieces(column)
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct))
        new = [k for k, x in enumerate(ids) if x is None]
        room = self.remembered - len(self.known)
        for k, x in zip(new, self._encode([distinct[k] for k in new])):
            ids[k] = x
            if room > 0 and len(distinct[k]) <= LONGEST_CACHED:
                self.known[distinct[k]] = x
                room -= 1
        return ids, np.asarray(pieces.indices), first

    def counts(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text. Null counts as empty."""
        ids, piece, first = self._lookup(column)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.diff(np.concatenate([[0], np.cumsum(sizes[piece])])[first])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin (with a closing entry)."""
        ids, piece, first = self._lookup(column)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
        start, n = np.cumsum(sizes) - sizes, sizes[piece]
        ends = np.concatenate([[0], np.cumsum(n)])
        return flat[np.arange(ends[-1]) + np.repeat(start[piece] - ends[:-1], n)], ends[first]


@lru_cache(maxsize=1)
def encoder(spec: str, remembered: int = CACHED_PIECES) -> TokenEncoder:
    """One encoder for each Python process; what it has learnt serves all of the process's tasks.

    It keeps to one thread, the core that Spark gave the task: more would take other tasks' cores,
    and each would hold memory of its own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenEncoder(spec, remembered)


def shipped_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast[str]:
    """Send a tokenizer file to the executors, which need not hold it: a few MB at any corpus size."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
