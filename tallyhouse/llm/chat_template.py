"""A chat template that is safe from delimiter injection, and a lossless tokenizer for it.

A turn is ``### role: text</turn>`` followed by a newline. Content is escaped by inserting a
backslash before every backslash and inside every delimiter; colons in roles are also escaped.
"""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import tiktoken

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TEXT_ESCAPE_RE = re.compile(r"\\|(?<=#)#|(?<=<)/(?=turn>)")
ROLE_ESCAPE_RE = re.compile(f"{TEXT_ESCAPE_RE.pattern}|:")
ESCAPE_SEQUENCE_RE = re.compile(r"\\(.)", re.DOTALL)
TURN_RE = re.compile(
    rf"{TURN_START}((?:[^\\:]|\\.)*+){ROLE_END}(.*?){TURN_END}", re.DOTALL
)

# The pre-tokenization pattern used to train GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Chunk long texts, preferably at word boundaries, as a very long run overflows the regex engine.
TEXT_CHUNK_RE = re.compile(r".{1,8192}\Z|.{0,8191}\S(?= )|.{8192}", re.DOTALL)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return the prefix, escaped body and suffix of a turn."""
    prefix = TURN_START + ROLE_ESCAPE_RE.sub(r"\\\g<0>", role) + ROLE_END
    return prefix, TEXT_ESCAPE_RE.sub(r"\\\g<0>", text), TURN_END


def unescape(body: str) -> str:
    return ESCAPE_SEQUENCE_RE.sub(r"\1", body)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted conversation."""
    for role, body in TURN_RE.findall(formatted):
        yield unescape(role), unescape(body)


class BytePairCodec:
    """Lossless BPE encoder and decoder backed by a ``.tiktoken`` ranks file.

    Only the file's bytes are pickled; each task builds the encoder lazily.
    """

    def __init__(self, ranks_file: str) -> None:
        self._ranks = Path(ranks_file).read_bytes()
        self._built = None

    def encode(self, text: str) -> list[int]:
        encoding = self._encoding()
        return [
            token
            for chunk in TEXT_CHUNK_RE.findall(text)
            for token in encoding.encode_ordinary(chunk)
        ]

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding().decode(ids.tolist())

    def _encoding(self) -> tiktoken.Encoding:
        if self._built is None:
            entries = map(bytes.split, self._ranks.splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
            self._built = tiktoken.Encoding(
                "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
        return self._built
