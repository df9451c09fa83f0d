"""Token ids of many texts with the `tokenizers` and `sentencepiece` libraries.

A byte-pair tokenizer spends most of its time on words it has seen before. Where no token
reaches from a word over the space behind it, the ids of a text are those of its words, one
after the other, so they are kept per word.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa

MAX_WORDS = 1_000_000   # kept per process, about 200 MB
MAX_TAILS = 20_000      # signs and what follows them, kept besides
GROUP_CHARS = 2_000_000 # of texts cut into words at a time

# A space behind other white space, with which it may form a token, and one that it may not.
_run = re.compile(r"[ \n\t\r] ")
_gap = re.compile(r"(?<=[^ \n\t\r]) ")
# Rarer kinds of white space, next to which a split rule may look further.
_rare_space = "[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

_LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha())    # Latin ones


def _parts(rule: dict | None, kind: str) -> list[dict]:
    """The steps of a tokenizer's rule."""
    return (rule or {}).get(kind, [rule or {}])


def _drops_spaces(splits: list[dict]) -> bool:
    return any(s.get("type") == "Split" and s["behavior"] == "Removed" and s["invert"] for s in splits)


def _splits_at_spaces(splits: list[dict]) -> bool:
    """Whether the split rule is one of the usual word patterns (in which only the space
    before a word can belong to it) or drops white space."""
    return _drops_spaces(splits) or any(
        s.get("type") == "ByteLevel" and s["use_regex"] and not s["add_prefix_space"] for s in splits)


class _ByWord:
    """Ids of texts, each the bytes of unsigned 32-bit integers, put together from words.

    Subclasses say how to encode strings as they stand, and which texts to encode whole.
    """

    whole: re.Pattern | None = None
    before = ""         # what stands before a text

    def __init__(self, max_words: int):
        self.max_words = max_words
        self.starts: dict[str, bytes] = {}      # ids of a text's first word
        self.known: dict[str, bytes] = {}       # ids of a word and the space before it

    def _encode(self, texts: list[str]) -> list[bytes]:
        raise NotImplementedError

    def _encode_words(self, words: list[str], known: dict[str, bytes], before: str) -> list[bytes]:
        return self._encode([before + w for w in words])

    def _look_up(self, words: list[str], known: dict[str, bytes], before: str, most: int | None = None) -> list[bytes]:
        """The ids of each of the distinct `words`. `known` keeps new ones, up to `most` in all
        (else `max_words`)."""
        found = [known.get(w) for w in words]
        new = [i for i, ids in enumerate(found) if ids is None]
        if new:
            fresh = self._encode_words([words[i] for i in new], known, before)
            for i, ids in zip(new, fresh):
                found[i] = ids
            known.update((words[i], found[i]) for i in new[:max(0, (most or self.max_words) - len(known))])
        return found

    def _cut(self, text: str) -> list[str]:
        """What comes before the first space, and the words that follow a space."""
        return _gap.split(text) if text[:1] == " " or _run.search(text) else text.split(" ")

    def _join(self, words: list[str], known: dict[str, bytes], before: str, ends: np.ndarray) -> list[memoryview]:
        """The ids of `words`, joined up to each of `ends`."""
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._look_up(distinct, known, before), pa.large_binary()).take(coded.indices)
        _, offsets, data = ids.buffers()
        at = np.frombuffer(offsets, np.int64, len(ids) + 1)[ends].tolist() if words else [0] * len(ends)
        return [memoryview(data or b"")[i:j] for i, j in zip([0, *at], at)]

    def _group(self, texts: list[str]) -> list[bytes]:
        cut = [self._cut(t) for t in texts]
        starts = self._join([words[0] for words in cut], self.starts, self.before, np.arange(1, len(cut) + 1))
        ends = np.cumsum([len(words) - 1 for words in cut], dtype=np.int64)
        rest = self._join([w for words in cut for w in islice(words, 1, None)], self.known, " ", ends)
        result = [b"".join(ids) for ids in zip(starts, rest)]
        whole = [i for i, t in enumerate(texts) if self.whole and self.whole.search(t)]
        for i, ids in zip(whole, self._encode([self.before + texts[i] for i in whole])):
            result[i] = ids
        return result

    def __call__(self, texts) -> list[bytes]:
        """The ids of each text; a null text is empty."""
        result: list[bytes] = []
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > GROUP_CHARS:
                result += self._group(held)
                held, size = [], 0
        return result + self._group(held)


class Encoder(_ByWord):
    """A tokenizer file of the `tokenizers` library. No special tokens are added; where a
    text holds the string of one, it gets that token, or with `special` off, is plain text.
    `before` is put in front of each text.

    The library's steps before its model take longer than the model. For a run of letters
    they only spell its bytes in other characters, so that is done here."""

    def __init__(self, path: str, max_words: int = MAX_WORDS, special: bool = True, before: str = ""):
        super().__init__(max_words)
        self.before = before
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")    # Spark runs the tasks
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        config = json.loads(self.tokenizer.to_str())
        added = [re.escape(t["content"]) for t in config["added_tokens"] if special or not t["special"]]
        splits = _parts(config["pre_tokenizer"], "pretokenizers")
        self.whole = re.compile("|".join([_rare_space, *added] if _splits_at_spaces(splits) else [""]))
        self.ignores_space = _drops_spaces(splits)
        self.ignores_case = {"type": "Lowercase"} in _parts(config["normalizer"], "normalizers")
        self.tails: dict[str, bytes] = {}       # ids of what follows the letters of a word
        self._spell_letters()

    def _pieces(self, text: str) -> list[str]:
        """What the library's model gets for a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if self.tokenizer.pre_tokenizer else [text]

    def _spell_letters(self) -> None:
        """Find how letters are spelled for the model, and which stay one piece with others."""
        pieces = {c: self._pieces(c) for c in _LETTERS}
        self.spelling = {ord(c): p[0] for c, p in pieces.items() if len(p) == 1}
        letters = "".join(map(chr, self.spelling))
        spelled = letters.translate(self.spelling)
        found = {before: self._pieces(before + letters) for before in ("", " ")}
        self.spaces = {before: p[0].removesuffix(spelled) for before, p in found.items()
                       if len(p) == 1 and p[0].endswith(spelled)}
        # An accent or another letter behind them may change them; these signs begin a new piece.
        signs = [c for c in map(chr, range(128)) if not c.isalpha() and self._pieces(f"a{c}a")[:1] == pieces["a"]]
        self.letters = re.compile(f"[{letters}]++(?=[{re.escape(''.join(signs))}]|\\Z)" if letters and signs else "(?!)")

    def _encode_words(self, words: list[str], known: dict[str, bytes], before: str) -> list[bytes]:
        if before not in self.spaces:
            return super()._encode_words(words, known, before)
        ends = [m.end() if (m := self.letters.match(w)) else 0 for w in words]
        heads = [h for h in {w[:n]: None for w, n in zip(words, ends) if n} if h not in known]
        tails = list({w[n:]: None for w, n in zip(words, ends) if 0 < n < len(w)})
        model, space = self.tokenizer.model, self.spaces[before]
        spelled = "\n".join(heads).translate(self.spelling).split("\n") if heads else []
        head_ids = {h: array("I", [t.id for t in model.tokenize(space + s)]).tobytes() for h, s in zip(heads, spelled)}
        tail_ids = dict(zip(tails, self._look_up(tails, self.tails, "", MAX_TAILS))) | {"": b""}
        others = iter(self._encode([before + w for w, n in zip(words, ends) if not n]))
        return [(head_ids.get(w[:n]) or known[w[:n]]) + tail_ids[w[n:]] if n else next(others)
                for w, n in zip(words, ends)]

    def _cut(self, text: str) -> list[str]:
        if not self.ignores_space:
            return super()._cut(text)
        return ["", *(text.encode().lower().decode() if self.ignores_case else text).split()]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


_encoders: dict[tuple, Encoder] = {}


def encoder(path: str, max_words: int = MAX_WORDS, special: bool = True) -> Encoder:
    """The encoder for a tokenizer file, loaded once per Python process. It remembers the
    ids of up to `max_words` words; fewer take less memory and more time."""
    key = (path, max_words, special)
    if key not in _encoders:
        _encoders[key] = Encoder(*key)
    return _encoders[key]


class PieceEncoder(_ByWord):
    """A `sentencepiece` model that puts a space before each text and has no token with a
    space behind other characters. Strings of control tokens are plain text."""

    before = " "

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        super().__init__(max_words)
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.space = self.model.piece_to_id("▁")

    def _encode(self, texts: list[str]) -> list[bytes]:
        # The model puts the space before each of them itself.
        found = self.model.encode([t[1:] for t in texts], num_threads=1)
        return [array("I", ids or [self.space]).tobytes() for ids in found]

    def __call__(self, texts) -> list[bytes]:
        texts = list(texts)
        return [ids if text else b"" for text, ids in zip(texts, super().__call__(texts))]
