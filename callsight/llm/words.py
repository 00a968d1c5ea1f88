"""Encoding texts word by word, with each part of a word encoded once per worker."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Parts stored before the oldest are given up; a worker keeps twice as many. About 200 bytes each.
KEPT_PARTS = 300_000
# Characters of text whose words are looked up together.
BLOCK = 4_000_000

LETTERS = "A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁ"
# Words are cut behind letters, and between punctuation or digits and a letter. An apostrophe stays with the
# letters behind it ('s), and so does white space other than one line break.
PARTS = re.compile(
    rf" ?[A-Za-z\x80-\U0010FFFF]*[{LETTERS}](?![A-Za-z\x80-\U0010FFFF])"
    rf"| ?[!-@\[-`{{-~]*[!-&(-@\[-`{{-~]\n?(?=[{LETTERS}])"
    r"| [^ ]*|[^ ]+")


class WordEncoder:
    """Token ids of texts for tokenizers whose tokens never reach over the end of a word or of its letters.

    Texts that begin or end with a space, or in which ``special`` finds a place
    where spaces do belong together, are encoded whole; all others by the parts
    of their words, with the same result. The words of many texts are looked up
    together, each distinct one once.

    Sent to the workers as a broadcast, so that a worker keeps one instance, with
    its parts, over all tasks it runs. ``load`` makes the encoder from the
    tokenizer's file: a function from a text to its ids, and an array that tells
    for each id whether its token begins with a space.
    """

    def __init__(self, model: bytes, load: Callable, special: str, dtype: str):
        self.model, self.load = model, load
        self.special, self.dtype = re.compile(special), np.dtype(dtype)
        self.encode, self.spaced, self.known, self.older = None, None, {}, {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"encode": None, "spaced": None, "known": {}, "older": {}}

    def whole(self, text: str) -> np.ndarray:
        """Ids by the tokenizer itself, without the store."""
        if self.encode is None:
            self.encode, self.spaced = self.load(self.model)
        return np.array(self.encode(text), self.dtype)

    def learn(self, parts: set[str]) -> None:
        """Store ``parts``, taken over from the older store where it has them."""
        self.known.update((part, self.older[part]) for part in parts if part in self.older)
        # One call for many: each of these begins at a token with a space, and has no other.
        words = [part for part in parts if part not in self.known and part[0] == " " and part[-1].isalnum()]
        for start in range(0, len(words), 100):
            some = words[start:start + 100]
            text = "".join(some)
            if not self.special.search(text):
                ids = self.whole(text)
                data, cuts = ids.tobytes(), (np.flatnonzero(self.spaced[ids]) * ids.itemsize).tolist()
                self.known.update(zip(some, map(data.__getitem__, map(slice, cuts, [*cuts[1:], len(data)])), strict=True))
        self.known.update((part, self.whole(part).tobytes()) for part in parts.difference(self.known))

    def words(self, text: str) -> pa.LargeListArray:
        """Ids of each word of ``text``, with the space before it."""
        words = pc.split_pattern(pa.array([text], pa.large_string()), " ").flatten().dictionary_encode()
        distinct = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary)
        parts = PARTS.findall(" " + pc.binary_join(distinct, pa.scalar(" ", pa.large_string()))[0].as_py())
        if len(self.known) > KEPT_PARTS:
            self.older, self.known = self.known, {}
        if missing := set(parts).difference(self.known):
            self.learn(missing)
        found = [self.known[part] for part in parts]
        ends = np.cumsum([0, *map(len, found)]) // self.dtype.itemsize
        starts = np.flatnonzero([part[0] == " " for part in parts])
        ids = np.frombuffer(b"".join(found), self.dtype)
        return pa.LargeListArray.from_arrays(np.append(ends[starts], ends[-1]), ids).take(words.indices)

    def block(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, their words looked up together."""
        special = pc.match_substring_regex(pa.array(texts, pa.large_string()), f"^ | $|{self.special.pattern}").to_pylist()
        split = [("", "", "") if whole else text.partition(" ") for text, whole in zip(texts, special, strict=True)]
        ends = np.cumsum([0, *(rest.count(" ") + 1 if rest else 0 for _, _, rest in split)])
        if ends[-1]:
            words = self.words(" ".join(rest for _, _, rest in split if rest))
            ids, ends = words.values.to_numpy(), words.offsets.to_numpy()[ends]
        for text, (first, _, rest), start, end in zip(texts, split, ends[:-1], ends[1:], strict=True):
            if rest:
                yield np.concatenate((self.whole(first), ids[start:end]))
            else:
                yield self.whole(text) if text else np.empty(0, self.dtype)

    def all_ids(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids that the tokenizer gives each whole text, in order."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= BLOCK:
                yield from self.block(waiting)
                waiting, size = [], 0
        yield from self.block(waiting)

    def ids(self, text: str) -> np.ndarray:
        """The ids that the tokenizer gives the whole ``text``."""
        return next(self.block([text]))
