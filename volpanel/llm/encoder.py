"""Token ids of whole texts, encoding each distinct word once.

For the usual tokenizers a token never crosses the start of a space that stands
alone between two words: such a space begins the next word's tokens or is
dropped.  So a text's ids are those of its words, each with its leading space,
one after another.  A space that touches other white space stays inside its word.
Arrow splits the texts of a batch and numbers their distinct words.

Words that are new are normalised and cut as the tokenizer's definition says, and
its model encodes each distinct part once.  Where the definition has other steps
than those known here, or a word has rare letters or a special token, the whole
tokenizer encodes it, many words at a time with a special token between them.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from tokenizers import Tokenizer

from volpanel.llm.tables import worker_state

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Keys that a table remembers at most, some 200 bytes each; then the less used half goes.
REMEMBERED = 400_000
#: Keys that the tokenizer gets as one text.
ENCODED_TOGETHER = 50
#: White space as a class of Arrow's patterns, whose ``\\s`` only knows ASCII.
WHITE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space that isn't alone between two words, and one that is.
TOUCHING, ALONE = rf"\A | \z|{WHITE} | {WHITE}", re.compile(r"(?<=\S) (?=\S)")
#: How a byte-level tokenizer cuts texts when its definition names no pattern.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Byte-level models spell bytes as characters: visible Latin-1 ones as themselves, the others from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + k for k, byte in enumerate(sorted(set(range(256)) - VISIBLE))}
#: Up to this letter all Unicode versions agree, and composing accents changes nothing.
LAST_COMMON_LETTER = "\u024f"
#: The key that closes a text.
END = ("", "end")


class _Codes(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key):
        code = self[key] = len(self)
        return code


def in_one_array(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All lists one after another, and where each starts (one more entry than lists)."""
    starts = np.zeros(len(found) + 1, np.int64)
    np.cumsum([len(ids) for ids in found], out=starts[1:])
    return np.fromiter(chain.from_iterable(found), np.int32, starts[-1]), starts


class WordTable:
    """Remembers the ids of the keys that ``encode_new`` (keys to ids and starts) has encoded."""

    def __init__(self, encode_new: Callable[[list], tuple[np.ndarray, np.ndarray]]):
        self.encode_new = encode_new
        self.codes, self.known = _Codes(), 0
        self.ids, self.starts, self.uses = np.empty(0, np.int32), np.zeros(1, np.int64), np.empty(0, np.int64)

    def _ids_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all codes in order, and where each code's start (one more entry than codes)."""
        lengths = self.starts[codes + 1] - self.starts[codes]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.repeat(self.starts[codes] - before[:-1], lengths) + np.arange(before[-1])], before

    def _forget_half(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:REMEMBERED // 2])
        keys = list(self.codes)
        self.ids, self.starts = self._ids_of(kept)
        self.uses, self.known = self.uses[kept] // 2, len(kept)
        self.codes = _Codes(zip([keys[k] for k in kept.tolist()], range(len(kept))))

    def _learn(self) -> None:
        new = list(islice(self.codes, self.known, None))
        self.known = len(self.codes)
        ids, starts = self.encode_new(new)
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + starts[1:]])

    def make_room(self) -> None:
        """Forget the less used keys of a full table; numbers given before no longer hold."""
        if self.known > REMEMBERED:
            self._forget_half()

    def numbers(self, keys: Iterable) -> np.ndarray:
        return np.array(list(map(self.codes.__getitem__, keys)), dtype=np.int64)

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all numbered keys in order, and where each key's start (one more entry than keys)."""
        if len(self.codes) > self.known:
            self._learn()
        self.uses = np.bincount(numbers, minlength=self.known) + np.pad(self.uses, (0, self.known - len(self.uses)))
        return self._ids_of(numbers)

    def lookup(self, texts: Iterable[list]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts' keys in order, and where each text starts (one more entry than texts)."""
        self.make_room()
        texts = list(texts)
        ids, before = self.ids_of(self.numbers(chain.from_iterable(texts)))
        return ids, before[np.cumsum([0, *map(len, texts)])]


def normalizing_steps(normalizer: dict | None) -> list[Callable[[str], str]] | None:
    """A definition's normalizer as functions for texts of common letters; None where one isn't known here."""
    steps: list[Callable[[str], str]] = []
    for step in [] if normalizer is None else normalizer.get("normalizers", [normalizer]):
        if step["type"] == "Lowercase":
            steps.append(str.lower)
        elif step["type"] == "Replace" and "Regex" in step["pattern"]:
            steps.append(partial(regex.compile(step["pattern"]["Regex"]).sub, step["content"]))
        elif step["type"] != "NFC":
            return None
    return steps


def part_pattern(cutter: dict | None) -> regex.Pattern | None:
    """What the parts match, for a byte-level cutter alone or behind one that keeps a pattern's matches."""
    first, *more = [{"type": None}] if cutter is None else cutter.get("pretokenizers", [cutter])
    last = more[0] if len(more) == 1 else first
    if last["type"] != "ByteLevel" or last["add_prefix_space"] or len(more) > 1 or last["use_regex"] == bool(more):
        return None
    if not more:
        return regex.compile(BYTE_LEVEL_PATTERN)
    keeps = first["type"] == "Split" and first["behavior"] == "Removed" and first["invert"]
    return regex.compile(first["pattern"]["Regex"]) if keeps and "Regex" in first["pattern"] else None


class WordEncoder:
    """Ids of texts by a ``tokenizers`` definition (its JSON), each text closed by the id ``end``."""

    def __init__(self, definition: str, end: int):
        # A task has one core; threads of the tokenizer would only take those of other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end = Tokenizer.from_str(definition), end
        special = self.tokenizer.get_added_tokens_decoder()
        self.mark = min((i for i, token in special.items() if not (token.lstrip or token.rstrip)), default=None)
        self.between = special[self.mark].content if special and self.mark is not None else ""
        self.table, self.parts = WordTable(self._encode_new), WordTable(self._encode_parts)
        rules, self.model = json.loads(self.tokenizer.to_str()), self.tokenizer.model
        self.steps, self.pattern = normalizing_steps(rules["normalizer"]), part_pattern(rules["pre_tokenizer"])
        known = (self.steps is not None and self.pattern is not None and rules["model"]["type"] == "BPE"
                 and not any(token.normalized for token in special.values()))
        #: Finds what only the whole tokenizer can encode.
        self.whole = re.compile("|".join([f"[^\1-{LAST_COMMON_LETTER}]", *(re.escape(t.content) for t in special.values())])
                                if known else "")

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_together(self, texts: list[str]) -> list[list[int]]:
        """Each text's ids by the whole tokenizer, which gets many texts as one."""
        found: list[list[int]] = []
        for k in range(0, len(texts), ENCODED_TOGETHER):
            some = texts[k:k + ENCODED_TOGETHER]
            ids = self._ids([self.between.join(some)])[0] if self.between else []
            cuts = [-1, *(at for at, i in enumerate(ids) if i == self.mark), len(ids)]
            # Texts that hold the special token themselves are encoded one by one.
            found += [ids[a + 1:b] for a, b in pairwise(cuts)] if len(cuts) == len(some) + 1 else self._ids(some)
        return found

    def _encode_parts(self, parts: list) -> tuple[np.ndarray, np.ndarray]:
        """The model's ids of each part; those in tuples are whole words."""
        whole = iter(self._ids_together([part[0] for part in parts if isinstance(part, tuple) and part != END]))
        found = []
        for part in parts:
            if isinstance(part, tuple):
                found.append([self.end] if part == END else next(whole))
            else:
                plain = part.isascii() and part.isalnum()
                spelled = part if plain else part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                found.append([token.id for token in self.model.tokenize(spelled)])
        return in_one_array(found)

    def _encode_new(self, keys: list) -> tuple[np.ndarray, np.ndarray]:
        texts = [" " + key if isinstance(key, str) else key[0] for key in keys]
        parts: list[list] = [[END] if key == END else [(text,)] if self.whole.search(text) else []
                             for key, text in zip(keys, texts)]
        plain = [k for k, own in enumerate(parts) if not own]
        # No plain text holds a zero character, so all can be normalised as one.
        together = "\0".join([texts[k] for k in plain])
        for step in self.steps or []:
            together = step(together)
        for k, text in zip(plain, together.split("\0")):
            parts[k] = self.pattern.findall(text)
        return self.parts.lookup(parts)

    @staticmethod
    def _words(texts: list[str]) -> pa.Array:
        """Each text's words, cut at spaces that stand alone."""
        column = pa.array(texts, pa.large_string())
        touching = pc.match_substring_regex(column, TOUCHING)
        if not pc.any(touching).as_py():
            return pc.split_pattern(column, " ")
        return pa.array([ALONE.split(text) if some else text.split(" ") for text, some in zip(texts, touching.to_pylist())],
                        pa.list_(pa.large_string()))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, and where each text starts (one more entry than texts)."""
        if not texts:
            return np.empty(0, np.int32), np.zeros(1, np.int64)
        self.table.make_room()
        words = self._words(texts)
        starts, distinct = words.offsets.to_numpy().astype(np.int64), words.values.dictionary_encode()
        numbers = self.table.numbers(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
        # What begins a text stands in a tuple, as no space comes before it.
        numbers[starts[:-1]] = self.table.numbers((word,) for word in words.values.take(pa.array(starts[:-1])).to_pylist())
        ids, before = self.table.ids_of(np.insert(numbers, starts[1:], self.table.codes[END]))
        return ids, before[starts + np.arange(len(starts))]


def worker_encoder(definition: str, end: int) -> WordEncoder:
    """This worker's encoder for the definition; what it has learnt serves later tasks too."""
    state = worker_state("encoders")
    if getattr(state, "made_for", None) != (definition, end):
        state.made_for, state.encoder = (definition, end), WordEncoder(definition, end)
    return state.encoder
