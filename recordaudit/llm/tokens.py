"""Token ids of whole texts, through the tokenizers library.

Texts repeat most of their words, so each worker remembers the ids of the
words it has met and asks the tokenizer only for new ones. That is exact
where no token crosses the cut between two words, which holds in front of
every space that follows a visible character; a text with spaces next to other
white space goes to the tokenizer whole. Many texts at a time are split by Arrow,
and each distinct word among them is looked up once.
"""

from __future__ import annotations

import functools
import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words that a worker remembers at most, those met lately: some 20 MB as Arrow arrays.
REMEMBERED = 500_000
#: Words remembered at most, as Python objects, for texts that are split one by one.
RECALLED = 50_000
#: Marks behind a word, which the tokenizers always cut off. An apostrophe can open a contraction.
MARKS = string.punctuation.replace("'", "")
WHITE_RUN = re.compile(r"\s | \s")
#: White space at either end of a text or next to other white space, as Arrow's expressions write it.
WHITE = r"[\s\v\x1c-\x1f\x{85}\pZ]"
LOOSE_WHITE = f"^{WHITE}|{WHITE}{WHITE}|{WHITE}$"
#: Bytes of text whose words are looked up together.
LOOKUP_BYTES = 1 << 23
#: How byte-level vocabularies spell bytes: printable ones as themselves, the others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: chr(b) for b in PRINTABLE} | {
    b: chr(0x100 + n) for n, b in enumerate(b for b in range(256) if b not in PRINTABLE)
}
#: The same for the UTF-8 bytes of the letters from U+0080 to U+00FF.
LATIN_LETTERS = {c: "".join(BYTE_LETTERS[b] for b in chr(c).encode()) for c in range(0x80, 0x100)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class TextEncoder:
    """Encodes texts to packed ids with one byte-level BPE tokenizer."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # the names of special tokens are ordinary text here
        self.lowers = self.direct("A") == self.direct("a")
        self.space = "" if self.direct(" a") == self.direct("a") else BYTE_LETTERS[0x20]
        self.line_break = self.direct("\n")
        self.units = self.tokenizer.model.tokenize
        self.known = pa.array([], pa.string()), pa.array([], pa.large_binary())
        self.recall = functools.lru_cache(RECALLED)(lambda word: self._word(word))
        self.marks: dict[str, bytes] = {"": b""}

    def direct(self, text: str) -> bytes:
        """Ids of a text, straight from the tokenizer."""
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letters(self, word: str, space: str) -> bytes | None:
        """Ids of a word of plain Latin letters, perhaps with marks behind; None for other words."""
        core = word.rstrip(MARKS)
        if not core.isalpha():
            return None
        letters = core.lower() if self.lowers else core
        if not letters.isascii():
            if max(core) > "\xff":
                return None
            letters = letters.translate(LATIN_LETTERS)
        # Letters are one unit, which the BPE model takes as it is.
        ids = packed([t.id for t in self.units(space + letters)])
        return ids if core == word else ids + self._mark(word[len(core) :])

    def _mark(self, mark: str) -> bytes:
        """Ids of the marks behind a word; short ones are remembered."""
        ids = self.marks.get(mark) or self.direct(mark)
        if len(mark) < 4:
            self.marks[mark] = ids
        return ids

    def _word(self, word: str) -> bytes:
        """Ids of a word behind a space. One with a line break inside is two words, the second behind the break."""
        head, line_break, tail = word.partition("\n")
        if not line_break:
            return self._letters(word, self.space) or self.direct(" " + word)
        if not head:  # no space stands before a line break
            ids = self._letters(tail, "")
            return self.direct(word) if ids is None else self.line_break + ids
        if not tail or head[-1].isspace() or tail[0].isspace():
            return self.direct(" " + word)
        return self.recall(head) + self.recall("\n" + tail)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if WHITE_RUN.search(text):
            return self.direct(text)
        first, *rest = text.split(" ")
        return self.direct(first) + b"".join(map(self.recall, rest))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of whole texts, each as ``encode`` gives them; a null text counts as empty."""
        texts = texts.fill_null("")
        block = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // LOOKUP_BYTES
        cuts = [*np.flatnonzero(np.diff(block, prepend=-1)).tolist(), len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield from self._encode_block(texts[a:b])
        pa.default_memory_pool().release_unused()  # a worker outlives its task, and would keep it

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words behind spaces. Only those that are not remembered go to the tokenizer."""
        known, known_ids = self.known
        place = pc.index_in(words, value_set=known)
        new = words.filter(place.is_null())
        new_ids = pa.array([self._word(w) for w in new.to_numpy(zero_copy_only=False).tolist()], pa.large_binary())
        at = place.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        unknown, others = at < 0, np.ones(len(known), bool)
        at[unknown] = len(known) + np.arange(len(new))
        others[at[~unknown]] = False
        ids = pa.concat_arrays([known_ids, new_ids]).take(pa.array(at))
        kept = pa.array(np.flatnonzero(others)[: max(0, REMEMBERED - len(words))])
        self.known = (
            pa.concat_arrays([words[:REMEMBERED], known.take(kept)]),
            pa.concat_arrays([ids[:REMEMBERED], known_ids.take(kept)]),
        )
        return ids

    def _encode_block(self, texts: pa.Array) -> Iterator[bytes]:
        loose = pc.match_substring_regex(texts, LOOSE_WHITE)
        # A line break between two visible characters opens a word of its own.
        even = pc.replace_substring(pc.if_else(loose, "", texts), "\n", " \n")
        split = pc.split_pattern(even, " ")
        words = split.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        _, ends, data = ids.buffers()
        ends, data = np.frombuffer(ends, np.int64), memoryview(data or b"")
        past = np.cumsum(pc.list_value_length(split).to_numpy())
        first = np.append(0, past[:-1])
        opening = words.dictionary.take(words.indices.take(pa.array(first))).to_pylist()
        for n, (is_loose, word, a, b) in enumerate(zip(loose.to_pylist(), opening, ends[first + 1].tolist(), ends[past].tolist(), strict=True)):
            if is_loose:
                yield self.encode(texts[n].as_py())
            else:  # no space stands before the first word
                yield (self._letters(word, "") or self.direct(word)) + data[a:b].tobytes()


@functools.cache
def encoder(path: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file."""
    return TextEncoder(path)
