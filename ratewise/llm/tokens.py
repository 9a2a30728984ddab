"""Token ids and token counts of whole texts with a public tokenizer file.

Many tokenizers never join the end of a word with the white space after it, so a text may
be cut before any white space that follows other text and encoded piece by piece.  The
encoder uses this twice: long texts are cut into pieces of bounded size, and each distinct
word is encoded once and then looked up.  Words are encoded in Arrow functions, in groups of
similar size in bytes.  Whether a tokenizer file allows this is decided from its rules; with
any other file, texts are encoded whole.
"""

from __future__ import annotations

import functools
import gc
import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, compress, count, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewise.llm.rows import whole_text

#: White space as tokenizers define it (Unicode White_Space), for use inside a character class.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: The same in texts without these four characters, which only Python takes for white space; much faster.
_PLAIN_WORD, _NOT_SPACE = re.compile(r"\s*\S+|\s+"), "\x1c\x1d\x1e\x1f"
_BARE_WORD = re.compile(f"[^{_SPACE}]+")
_CUT = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")


def pieces(texts: list[str], size: int, cut: bool = True) -> Iterator[list[tuple[int, str]]]:
    """Groups of (text number, piece) of about ``size`` bytes each, in text order.

    Texts longer than ``size`` are cut before white space, if ``cut`` allows it; a word is never cut.
    """
    group, room = [], size
    for number, text in enumerate(texts):
        # Bytes in a character of this text, on average.
        width = 1 if text.isascii() else len(text.encode("utf-8", "replace")) / len(text)
        start = 0
        while start < len(text):
            left = int(room / width) + 1
            at = _CUT.search(text, start + left) if cut and len(text) - start > left else None
            end = at.start() if at else len(text)
            group.append((number, text[start:end]))
            room -= (end - start) * width
            start = end
            if room <= 0:
                yield group
                group, room = [], size
    if group:
        yield group


def _splits_at_space(text: str) -> bool:
    """Whether Python's white space in the text is the tokenizers' as well."""
    return not any(c in text for c in _NOT_SPACE)


def split_words(text: str) -> list[str]:
    """The text's words, each with the white space before it."""
    return (_PLAIN_WORD if _splits_at_space(text) else _WORD).findall(text)


#: Rules of tokenizer files under which a text's words can be encoded one by one.  ``SPACED`` keeps
#: the white space before a word, ``BARE`` drops it together with the case of letters.
SPACED, BARE = "spaced", "bare"
_BARE_STEPS = ["NFC", "Replace", "Lowercase"]
_BARE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def word_rule(config: dict) -> str | None:
    """The rule by which a tokenizer file's texts may be cut into words, or None."""
    if config.get("truncation") or config.get("padding") or any(
            t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or re.search(f"[{_SPACE}]", t["content"])
            for t in config.get("added_tokens") or []):
        return None
    before, steps = config.get("normalizer"), config.get("pre_tokenizer") or {}
    steps = steps.get("pretokenizers", [steps])
    if steps[-1].get("type") != "ByteLevel" or steps[-1].get("add_prefix_space"):
        return None
    if before is None and len(steps) == 1 and steps[0].get("use_regex", True):
        return SPACED
    changes = (before or {}).get("normalizers") or []
    if ([c["type"] for c in changes] == _BARE_STEPS and changes[1]["pattern"] == {"Regex": r"\s+"} and changes[1]["content"] == " "
            and len(steps) == 2 and not steps[1].get("use_regex", True) and steps[0].get("pattern") == {"Regex": _BARE_PATTERN}
            and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and config["model"]["type"] == "BPE"):
        return BARE
    return None


#: Letters and numbers of the Latin alphabets in lower case; their classes and cases are the same in every Unicode version.
_LETTER, _NUMBER = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u024f", "0-9\xb2\xb3\xb9\xbc-\xbe"
_LATIN = re.compile("[\0-\u024f]*")
#: A run that such tokenizers never join with the next one, or the space between two words.
_RUN = re.compile(f" |'(?:s|t|re|ve|m|ll|d)|[{_LETTER}]+|[{_NUMBER}]|[^ {_LETTER}{_NUMBER}]+")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: visible characters for themselves, others from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + k for k, b in enumerate(hidden)}


def _places(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``firsts[k]`` to ``firsts[k] + sizes[k] - 1`` for one k after another."""
    shift = np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes)
    return shift + np.arange(len(shift))


class Memory:
    """Token ids of about ``limit`` words; ``learn`` gives the ids of new ones and how many each has.

    When the memory is full, words looked up only once since the last clean-up are forgotten.
    """

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int):
        self.learn, self.limit, self.slots = learn, limit, {}
        self.ids, self.sizes, self.uses = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _forget_rare(self) -> None:
        kept = self.uses > 1
        if kept.sum() > self.limit // 2:
            kept = self.uses > np.median(self.uses[kept])
        self.ids = self.ids[np.repeat(kept, self.sizes)]
        self.sizes, self.uses = self.sizes[kept], np.zeros(kept.sum(), np.int64)
        self.slots = dict(zip(compress(self.slots, kept.tolist()), count()))

    def look_up(self, words: pa.StringArray) -> np.ndarray:
        """The slots of the words, valid until the next call.

        Arrow finds the distinct words, so that only those become Python strings.
        """
        if len(self.slots) > self.limit:
            self._forget_rare()
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(self.slots.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(slots < 0)
        if len(new):
            unknown, slots[new] = distinct[new].tolist(), len(self.slots) + np.arange(len(new))
            self.slots.update(zip(unknown, slots[new].tolist()))
            ids, sizes = self.learn(unknown)
            self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
            self.uses = np.append(self.uses, np.zeros(len(sizes), np.int64))
        self.uses[slots] += 1
        return slots[words.indices.to_numpy()]

    def ids_of(self, slots: np.ndarray) -> np.ndarray:
        return self.ids[_places((np.cumsum(self.sizes) - self.sizes)[slots], self.sizes[slots])]


def _without_cycles(encode: Callable) -> Callable:
    """Run a function that makes many lists but no reference cycles without Python's search for cycles."""
    @functools.wraps(encode)
    def run(*args):
        active = gc.isenabled()
        gc.disable()
        try:
            return encode(*args)
        finally:
            if active:
                gc.enable()

    return run


class WordEncoder:
    """Encodes texts without added special tokens, remembering about ``max_words`` words."""

    def __init__(self, path: str, max_words: int = 800_000, group_size: int = 2_000_000):
        from tokenizers import Tokenizer

        # Spark runs a task on every core already; the library's own threads only add work.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.rule = word_rule(config)
        self.added = [t["content"] for t in config.get("added_tokens") or []]
        self.group_size = group_size
        self.words = Memory(self._bare_words if self.rule == BARE else self._encoded, max_words)
        self.runs, self.letters, self.model = Memory(self._runs, max_words // 2), _byte_letters(), self.tokenizer.model

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has."""
        return self._flat([x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    @staticmethod
    def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()), sizes

    def _runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Visible ASCII stands for itself.
        written = [run if run.isascii() and run.isprintable() else run.encode().decode("latin-1").translate(self.letters) for run in runs]
        return self._flat([[token.id for token in self.model.tokenize(run)] if run != " " else [] for run in written])

    def _is_latin(self, text: str) -> bool:
        """Whether a text has Latin characters only, in lower case too, and no added token."""
        return ((text.isascii() or bool(_LATIN.fullmatch(text) and _LATIN.fullmatch(text.lower())))
                and not any(t in text for t in self.added))

    def _bare_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of Latin characters have the ids of their runs; others are encoded whole."""
        if self._is_latin(" ".join(words)):
            latin = np.ones(len(words), bool)
        else:
            latin = np.fromiter(map(self._is_latin, words), bool, len(words))
        slots = self.runs.look_up(pa.array(_RUN.findall(" ".join(compress(words, latin)).lower()), pa.string()))
        word = np.cumsum(slots == self.runs.slots.get(" "))
        ids, sizes = self._encoded(list(compress(words, ~latin)))
        found = np.zeros(len(words), np.int64)
        found[latin] = np.bincount(word, self.runs.sizes[slots], latin.sum())[:latin.sum()]
        found[~latin] = sizes
        ids = np.concatenate([self.runs.ids_of(slots), ids])
        firsts = np.zeros(len(words), np.int64)
        order = np.concatenate([np.flatnonzero(latin), np.flatnonzero(~latin)])
        firsts[order] = np.cumsum(found[order]) - found[order]
        return ids[_places(firsts, found)], found

    def _parted(self, text: str) -> str:
        """The text with only ASCII white space between words; in lower case if that can't differ from the tokenizer's."""
        if self._is_latin(text):
            text = text.lower()
            if "\x85" not in text and "\xa0" not in text:
                return text
        return " ".join(text.split() if _splits_at_space(text) else _BARE_WORD.findall(text))

    def _split(self, texts: list[str]) -> pa.ListArray:
        """The words of each text."""
        if self.rule == SPACED:
            return pa.array(map(split_words, texts), pa.list_(pa.string()))
        return pc.ascii_split_whitespace(pa.array(map(self._parted, texts), pa.string()))

    def _groups(self, texts: list[str]) -> Iterator[tuple[np.ndarray, Memory, np.ndarray]]:
        """For each group of pieces: the text number of every word, and the words' slots in a memory."""
        for group in pieces(texts, self.group_size, cut=self.rule is not None):
            numbers, parts = zip(*group)
            if self.rule is None:
                whole = Memory(self._encoded, 0)
                whole.ids, whole.sizes = self._encoded(list(parts))
                yield np.array(numbers), whole, np.arange(len(parts))
                continue
            words = self._split(parts)
            yield np.repeat(numbers, words.value_lengths()), self.words, self.words.look_up(words.flatten())

    @_without_cycles
    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        counts = np.zeros(len(texts), np.int64)
        for numbers, memory, slots in self._groups(texts):
            counts += np.bincount(numbers, memory.sizes[slots], len(texts)).astype(np.int64)
        return counts

    @_without_cycles
    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text."""
        counts, parts = np.zeros(len(texts), np.int64), [np.empty(0, np.uint32)]
        for numbers, memory, slots in self._groups(texts):
            parts.append(memory.ids_of(slots))
            counts += np.bincount(numbers, memory.sizes[slots], len(texts)).astype(np.int64)
        return np.concatenate(parts), counts


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, shared by all tasks of a Python worker."""
    return WordEncoder(path)


def token_count(tokenizer: str, text_column: str = "text") -> Column:
    """Column expression: tokens of each whole text; a null or empty text has none.

    ``tokenizer`` is the path of a tokenizer file that every worker can open.  Only the
    counts leave the function.  Special tokens' strings inside a text count as one token
    each, as is the library's default.
    """
    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(encoder(tokenizer).count(texts.tolist()))

    return counted(whole_text(text_column))
