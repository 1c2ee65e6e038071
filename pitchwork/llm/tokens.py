"""Encode text as token ids, packed as little-endian unsigned 32-bit integers."""

import re
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4

# Limits the cache to about 100 MB per Python worker. Once it is full, new words are tokenized on every occurrence.
MAX_CACHED_WORDS = 690_000
MAX_CACHED_WORD_LENGTH = 32

# A plain word consists of Latin-1 letters and at most one trailing punctuation mark.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
PLAIN_WORD_PATTERN = re.compile(f"([{LETTERS}]+)([.,;:!?]?)")

PROBE_TEXT = f"The  quick\tfox's 12 JUMPS,\nnaïve dogs; !? {LETTERS} 'til: ́x ΟΔΟΣ 漢字 why? Über! end.".encode()


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder(dict):
    """Encodes text exactly as a ``tokenizers`` definition does, without special tokens, padding or truncation.

    Many tokenizers process each word independently, and each letter of a plain word independently until the model
    merges them. If a probe text confirms this behaviour, plain words are passed directly to the model and token ids
    are cached per word. This is several times faster than tokenizing whole texts.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._spelling = {ord(letter): self._spelled(letter) for letter in LETTERS}
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        all_bracketed = all(re.fullmatch(r"[<\[]\S+", token) for token in added_tokens)
        self._by_word = all_bracketed and self._words(PROBE_TEXT) == self._whole(
            PROBE_TEXT
        )

    def __missing__(self, word: bytes) -> bytes:
        plain_match = PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not plain_match:
            ids = self._whole(word)
        elif plain_match[2]:
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = pack_ids(
                [
                    token.id
                    for token in self._merge(plain_match[1].translate(self._spelling))
                ]
            )
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return self._words(text) if self._by_word else self._whole(text)

    def _words(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _whole(self, text: bytes) -> bytes:
        return pack_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _spelled(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's encoder."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_worker_encoder() -> TextEncoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_worker_encoder
