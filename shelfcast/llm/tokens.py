"""Token ids of whole texts, with a vocabulary file of the tokenizers library."""

from __future__ import annotations

import functools
import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute

#: Words of a generation whose ids a worker remembers. When one is full, the one before is forgotten, but for words that come up again.
REMEMBERED_WORDS = 550_000

#: Characters of texts whose words are looked up together.
TOGETHER_CHARS = 2_000_000

#: How byte-level vocabularies write a space.
_SPACE = "\u0120"
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
#: Letters, punctuation and single line ends, which tokenizers that split texts into words take apart. An apostrophe may belong to a word.
_PIECES = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+|(?<=\S)\n(?!\s)")


def default_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as the tokenizer does, but each distinct word only once.

    BPE tokenizers that split texts into words never join characters across a space that
    follows another character than white space. Texts are therefore cut there, and the ids
    of each part are remembered. The first text is also encoded whole, and must give the same.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.inner: dict[str, bytes] = {}
        self.checked = False
        #: The ids that begin with a space, if this tokenizer keeps it with the word that follows.
        vocab = self.tokenizer.get_vocab()
        starts = np.zeros(max(vocab.values(), default=0) + 1, bool)
        starts[[i for x, i in vocab.items() if x.startswith(_SPACE)]] = True
        self.starts = starts if starts[self.tokenizer.encode(" a b", add_special_tokens=False).ids].sum() == 2 else None

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _after_space(self, words: set[str]) -> dict[str, bytes]:
        """The ids of each word with a space before it. Those without white space are encoded as one text, which is faster."""
        found = {}
        if self.starts is not None and (plain := [x for x in words if x and " " not in x and x.isprintable()]):
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(["", *plain])], add_special_tokens=False)[0].ids, "<u4")
            at = np.flatnonzero(self.starts[ids])
            if len(at) == len(plain):
                data, cuts = ids.tobytes(), [*(4 * at).tolist(), 4 * len(ids)]
                found = {x: data[i:j] for x, i, j in zip(plain, cuts, cuts[1:])}
        if rest := [x for x in words if x not in found]:
            encoded = self.tokenizer.encode_batch_fast([f" {x}" for x in rest], add_special_tokens=False)
            found.update(zip(rest, [_packed(x.ids) for x in encoded]))
        return found

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow a space, from those of their pieces, so that each piece is encoded once."""
        known, older, inner = self.known, self.older, self.inner
        parted = {x: found for x in words if len(found := _PIECES.findall(x)) > 1 and sum(map(len, found)) == len(x)}
        heads = {x[0] for x in parted.values()}.difference(known)
        known.update({x: older[x] for x in heads if x in older})
        known.update(self._after_space((words.difference(parted) | heads).difference(known)))
        if len(inner) > REMEMBERED_WORDS // 4:
            inner.clear()
        if new := list({x for _, *rest in parted.values() for x in rest}.difference(inner)):
            found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            inner.update(zip(new, [_packed(x.ids) for x in found]))
        for word, (head, *rest) in parted.items():
            known[word] = known[head] + b"".join(map(inner.__getitem__, rest))

    def _knowing(self, words: list[str]) -> dict[str, bytes]:
        """The ids of remembered words, among them all of these as they are after a space."""
        if len(self.known) > REMEMBERED_WORDS:
            self.older, self.known = self.known, {}
        known = self.known
        new = set(words).difference(known)
        if again := {x: self.older[x] for x in new if x in self.older}:
            known.update(again)
            new.difference_update(again)
        if new:
            self._learn(new)
        return known

    def count(self, texts: list[str]) -> np.ndarray:
        """How many ids each text has. A word that many of the texts hold is looked up once for all of them."""
        upto = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        found, start = [np.zeros(0, np.int64)], 0
        while start < len(texts):
            stop = int(np.searchsorted(upto, (upto[start - 1] if start else 0) + TOGETHER_CHARS)) + 1
            found.append(self._count(texts[start:stop]))
            start = stop
        return np.concatenate(found)

    def _count(self, texts: list[str]) -> np.ndarray:
        for text in texts:
            if self.checked:
                break
            self.encode(text)
        every = "\0".join(texts)
        special = [x for x in self.special if x in every]
        apart = [i for i, x in enumerate(texts) if _SPACE_AFTER_SPACE.search(x) or special and any(y in x for y in special)]
        alone = {i: len(self.encode(texts[i])) // 4 for i in apart}
        words = pa.compute.split_pattern(pa.array(["" if i in alone else x for i, x in enumerate(texts)] if alone else texts, pa.large_string()), " ")
        cuts, words = words.offsets.to_numpy(), words.flatten()
        after_space = np.ones(len(words), bool)
        after_space[cuts[:-1]] = False
        firsts = words.take(pa.array(cuts[:-1])).to_pylist()
        words = words.filter(pa.array(after_space)).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        known = self._knowing(distinct)
        size = np.fromiter(map(len, map(known.__getitem__, distinct)), np.int64, len(distinct)) // 4
        before = np.r_[0, np.cumsum(size[words.indices.to_numpy()])]
        cuts = cuts - np.arange(len(cuts))
        found = before[cuts[1:]] - before[cuts[:-1]]
        if some := [i for i, x in enumerate(firsts) if x]:
            found[some] += [len(x.ids) for x in self.tokenizer.encode_batch_fast([firsts[i] for i in some], add_special_tokens=False)]
        for i, n in alone.items():
            found[i] = n
        return found

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if any(x in text for x in self.special):
            return self.whole(text)
        if _SPACE_AFTER_SPACE.search(text):
            first, *rest = _BEFORE_SPACE.split(text)
            rest = [x[1:] for x in rest]
        else:
            first, *rest = text.split(" ")
        known = self._knowing(rest)
        ids = (self.whole(first) if first else b"") + b"".join(map(known.__getitem__, rest))
        if not self.checked and rest:
            self.checked = True
            if ids != self.whole(text):
                raise ValueError("this tokenizer joins characters across spaces; its texts can't be encoded by word")
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def encoder(file: str) -> Encoder:
    """The worker's encoder for a vocabulary file, which every executor must be able to read."""
    return Encoder(file)
