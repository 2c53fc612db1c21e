"""Byte-level BPE: encoding whole texts with the tokenizers library, and decoding ids to bytes.

A rank file holds one token per line, its bytes in base64 and its rank, which
is also its id. The library works on characters, so each byte is written as
one printable character; the same table, reversed, turns tokens into bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from fleetlake.llm.common import text_bytes

# The split pattern of the rank files: no merge crosses the border of a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MATCHES = regex.compile(SPLIT_PATTERN)
# A blank that a match may hold together with the white space after it.
WIDE_BLANK = regex.compile(r" (?:\s|$)")
# Bytes that the pieces known to a Python worker may take, and what each takes beside its text and ids.
CACHE_BYTES = 192 << 20
PIECE_BYTES = 200


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in order of their ids."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} are not 0, 1, 2, ...")
    return [token for _, token in ranked]


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that the merges below this token's own rank leave of its bytes."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        at = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def build_tokenizer(tokens: list[bytes]) -> Tokenizer:
    """A tokenizer with these tokens and no special ones; ids are positions in the list."""
    characters = byte_characters()
    ranks = {token: rank for rank, token in enumerate(tokens)}

    def written(token: bytes) -> str:
        return "".join(characters[b] for b in token)

    merges = [tuple(map(written, _last_merge(token, ranks))) for token in tokens if len(token) > 1]
    tokenizer = Tokenizer(BPE({written(token): rank for token, rank in ranks.items()}, merges))
    tokenizer.pre_tokenizer = Sequence([Split(Regex(SPLIT_PATTERN), "isolated"),
                                        ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


class _KnownPieces(dict):
    """Ids by piece of text, as int32 bytes; a piece is encoded when it is first asked for.

    Texts repeat most of their pieces. A piece's matches are known by themselves too, so that a word
    before a full stop and the same word before a blank are encoded once. When half the memory is full, the
    pieces become the older ones, and those of the older ones that no text asked for again are forgotten.
    """

    def __init__(self, tokenizer: Tokenizer, cache_bytes: int):
        self.cache_bytes = cache_bytes
        self.model = tokenizer.model
        self.characters = dict(enumerate(byte_characters()))
        self.held = 0
        self.older: dict[str, bytes] = {}

    def _encode(self, written: str) -> bytes:
        return array("i", [token.id for token in self.model.tokenize(written)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is not None:
            pass
        elif piece.isascii() and piece.removeprefix(" ").isalpha():
            ids = self._encode(piece.replace(" ", self.characters[32]))
        else:
            matches = MATCHES.findall(piece)
            ids = (b"".join([self[match] for match in matches]) if len(matches) > 1
                   else self._encode(piece.encode().decode("latin-1").translate(self.characters)))
        self.held += PIECE_BYTES + len(piece) + len(ids)
        if self.held > self.cache_bytes // 2:
            self.older = dict(self)
            self.clear()
            self.held = 0
        self[piece] = ids
        return ids


class Encoder:
    """Encodes whole texts, piece by piece."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self.known = _KnownPieces(Tokenizer.from_str(definition), cache_bytes)

    def encode(self, text: str) -> np.ndarray:
        if WIDE_BLANK.search(text):
            pieces = MATCHES.findall(text)
        else:
            # A blank before anything but white space begins a match, so texts can be cut there.
            first, *rest = text.split(" ")
            pieces = [first, *[" " + piece for piece in rest]]
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)


def joined_entries(entries: pa.Array, arrays: pa.ListArray) -> Iterator[memoryview]:
    """For every row of ids, the entries (large_binary) that they stand for, joined; a null row gives nothing."""
    taken = entries.take(arrays.values)
    _, starts, data = taken.buffers()
    borders = np.frombuffer(starts, np.int64)[arrays.offsets.to_numpy()] if len(taken) else np.zeros(len(arrays) + 1, int)
    data = memoryview(data or b"")
    for start, end, valid in zip(borders[:-1], borders[1:], arrays.is_valid().to_numpy(zero_copy_only=False)):
        yield data[start:end] if valid else data[:0]


_ENCODERS: dict[str, Encoder] = {}


def _encoder(definition: str, cache_bytes: int) -> Encoder:
    """One encoder per tokenizer and Python worker."""
    if definition not in _ENCODERS:
        _ENCODERS[definition] = Encoder(definition, cache_bytes)
    return _ENCODERS[definition]


def encode(text: Column | str, tokenizer_file: str, cache_bytes: int = CACHE_BYTES) -> Column:
    """The ids of a whole text as array<int>; null and empty texts give an empty array.

    ``tokenizer_file`` is a rank file that the Spark driver can read; its
    content travels with the tasks. Strings of special tokens are ordinary text.
    """
    definition = build_tokenizer(read_ranks(tokenizer_file)).to_str()

    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder = _encoder(definition, cache_bytes)
        rows = [encoder.encode(text.as_py()) for text in texts]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rows, np.zeros(0, np.int32)])))

    return encode_batch(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """The bytes that an array of ids stands for; null gives no bytes.

    A character can be split over tokens, so bytes are joined over the whole
    array before they are read as text. Cast the result to string, or use
    ``decode_text`` where the array may begin or end inside a character.
    """
    tokens = pa.array(read_ranks(tokenizer_file), pa.large_binary())

    @F.arrow_udf("binary")
    def decode_batch(arrays: pa.Array) -> pa.Array:
        return pa.array(map(bytes, joined_entries(tokens, arrays)), pa.binary())

    return decode_batch(ids)


def decode_text(ids: Column | str, tokenizer_file: str) -> Column:
    """Ids as text; bytes of a character that the array holds only in part become U+FFFD."""

    @F.arrow_udf("string")
    def as_text(values: pa.Array) -> pa.Array:
        return pa.array([value.as_py().decode("utf-8", "replace") for value in values], pa.string())

    return as_text(decode(ids, tokenizer_file))


def token_offsets(text: Column | str, ids: Column | str, tokenizer_file: str) -> Column:
    """(start, end) of every token of ``text`` in characters, as array<struct>.

    Tokens that hold parts of one character all span that character.
    """
    lengths = np.array([len(token) for token in read_ranks(tokenizer_file)])

    @F.arrow_udf("array<struct<start: int, end: int>>")
    def spans(texts: pa.Array, arrays: pa.Array) -> pa.Array:
        rows = []
        for value, ids in zip(texts, arrays):
            starts_character = (np.frombuffer(value.as_py(), np.uint8) & 0xC0) != 0x80
            character = np.cumsum(starts_character) - 1
            ends = np.cumsum(lengths[np.array(ids.as_py() or [], np.int64)])
            begins = np.concatenate([[0], ends[:-1]]).astype(np.int64) if len(ends) else ends
            rows.append([{"start": int(character[a]), "end": int(character[b - 1]) + 1}
                         for a, b in zip(begins, ends)])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return spans(text_bytes(text), ids)


def encode_documents(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                     text_column: str = "text", cache_bytes: int = CACHE_BYTES) -> DataFrame:
    """(doc_id, token_ids) of every document row; repeated rows are kept, other columns are not read.

    ``cache_bytes`` bounds what a Python worker remembers; less memory takes more time.
    """
    return documents.select(F.col(id_column).alias("doc_id"), encode(text_column, tokenizer_file, cache_bytes).alias("token_ids"))
