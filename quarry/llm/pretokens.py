"""Byte-level encoding of texts in parts that can be encoded independently.

The split pattern of the vocabulary always cuts between a word and the white
space after it, so long texts are encoded section by section. Common
characters are encoded by tiktoken, which is several times faster; others go
to the tokenizers library, since how their letters and digits are told apart
depends on its Unicode version. Both give the same ids.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"

# Characters of the same class in every Unicode version, and the split pattern of the vocabulary for them.
COMMON = re.compile("[\t\n\r -~¡¿«»À-ÿ‘’“”–—…€]*")
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[0-9]+| ?[^\s{LETTER}0-9]+|\s+(?!\S)|\s+"
WORDS = re.compile(PATTERN)

# White space, and the runs between which the vocabulary's pattern always cuts.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
BLANK = re.compile(f"[{SPACE}]+")
WORD_END = re.compile(rf"(?<=[^{SPACE}]) ")

# Long texts are split in parts of about so many characters, which bounds the list of their pieces.
SECTION = 1_000_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


def sections(text: str) -> Iterator[str]:
    """``text`` in parts of about ``SECTION`` characters, each ending with a word."""
    at = 0
    while len(text) - at > SECTION and (end := WORD_END.search(text, at + SECTION)):
        yield text[at:end.start()]
        at = end.start()
    yield text[at:]


def is_common(text: str) -> bool:
    return COMMON.fullmatch(text) is not None


def pretokens(text: str) -> list[str]:
    """Pieces of ``text`` whose token ids, put together, are those of the text.

    Runs with unusual characters stay whole.
    """
    if is_common(text):
        return WORDS.findall(text)
    return [piece for run in RUNS.findall(text) for piece in (WORDS.findall(run) if is_common(run) else [run])]


def stretches(text: str) -> Iterator[str]:
    """``text`` in parts that are as long as possible and hold only common or no common runs."""
    for _, group in itertools.groupby(RUNS.findall(text), is_common):
        runs = list(group)
        # The pattern would join white space at the end of a part to that before it.
        last = runs.pop() if BLANK.fullmatch(runs[-1]) else ""
        yield from filter(None, ("".join(runs), last))


class ByteLevelEncoder:
    """Token ids as the tokenizers library gives them for a byte-level vocabulary.

    With ``specials_are_text`` the strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, specials_are_text: bool = False) -> None:
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.library.encode_special_tokens = specials_are_text
        special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.special = {} if specials_are_text else special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if made != sorted(set(made)):
            raise ValueError("the tokens of the vocabulary must be numbered in the order of their merges")
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, token))
                         for token, i in model["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("common", pat_str=PATTERN, special_tokens={},
                                      mergeable_ranks={token: i for i, token in self.bytes_of.items()})

    def encode_part(self, text: str) -> list[int]:
        """Ids of a text without special tokens that consists of whole runs."""
        if is_common(text):
            return self.fast.encode_ordinary(text)
        return self.library.encode(text, add_special_tokens=False).ids

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """Sections of ``text``, and the special tokens between them marked true."""
        for i, part in enumerate(self.special_pattern.split(text) if self.special_pattern else [text]):
            if i % 2:
                yield part, True
            elif part:
                yield from ((section, False) for section in sections(part))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; null counts as empty."""
        ids = [np.zeros(0, np.int32)]
        for part, special in self.parts(text or ""):
            if special:
                ids.append([self.special[part]])
            elif is_common(part):
                ids.append(self.fast.encode_to_numpy(part))
            else:
                ids += map(self.encode_part, stretches(part))
        return np.concatenate(ids, dtype=np.int32, casting="unsafe")


@functools.cache
def byte_level_encoder(path: str, specials_are_text: bool = False) -> ByteLevelEncoder:
    """One encoder per Python worker."""
    return ByteLevelEncoder(path, specials_are_text)
