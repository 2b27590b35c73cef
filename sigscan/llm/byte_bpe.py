"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

Vocabularies name their tokens by characters, one for each byte. Encoding splits a text
by the vocabulary's pattern, maps the bytes of each part to those characters and merges
them; decoding reverses the table. Tokens may end inside a character: offsets then cover
the whole character, and decoding gives back bytes, so nothing is lost at such a cut.

Token ids are kept as packed little-endian 32-bit integers, the form in which training
jobs read them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from sigscan.llm.tables import documents
from sigscan.llm.text import pieces

# How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Between two characters that aren't white space, a part always starts at the space.
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Found in new stretches, joined by spaces, if one is empty or has white space at an end.
UNSAFE = re.compile(r"\s\s|\s$")

# Encodings of short stretches kept by each worker while a task runs: about 150 bytes each,
# 20 MB in all.
REMEMBERED = 1 << 17
LONGEST_REMEMBERED = 48


def byte_characters() -> list[str]:
    """The character for each byte: itself where printable, else the next from U+0100 on."""
    spare = iter(range(256, 512))
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def merges_of(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """For each token of several bytes, the two tokens it is merged from, by rank."""
    never, pairs = len(ranks), []
    for token in sorted(ranks, key=ranks.__getitem__):
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joined = [ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
            i = joined.index(min(joined))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            pairs.append((parts[0], parts[1]))
    return pairs


def spec_from_ranks(path: str) -> str:
    """A tokenizer description made from a file of base64 tokens with their ranks."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    names = byte_characters()
    name = {token: "".join(names[b] for b in token) for token in ranks}
    pairs = [(name[a], name[b]) for a, b in merges_of(ranks)]
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=pairs))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer.to_str()


def spec_from_json(path: str) -> str:
    """The description in a file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class ByteBpe:
    """Encoder and decoder of one worker process; get it from ``codec``."""

    def __init__(self, spec: str, quick: bool):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.after_space: dict[str, bytes] = {}
        byte = {c: b for b, c in enumerate(byte_characters())}
        vocab = self.tokenizer.get_vocab()
        self.tokens = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        self.sizes = np.array([len(t) for t in self.tokens], np.int64)
        if quick:
            ranks = {self.tokens[i]: i for i in self.tokenizer.get_vocab(with_added_tokens=False).values()}
            self.merge = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def merge(self, text: str) -> list[int]:
        """Ids of a text that isn't remembered."""
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text.

        A text is encoded in stretches from one single space to the next, which never
        share a token; most stretches recur, so their ids are remembered.
        """
        stretches = text.split(" ")
        found, missing, new = self._remembered(stretches)
        joined = " ".join(new)
        if UNSAFE.search(joined):
            stretches = SAFE_CUT.split(text)
            found, missing, new = self._remembered(stretches)
            joined = " ".join(new)
        # Encoded together, then told apart by how many bytes each stretch has.
        ids = np.array(self.merge(joined), "<u4")
        ends = np.cumsum([len(s.encode()) + 1 for s in new]) - 1
        cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")).tolist()
        data, start = ids.tobytes(), 0
        for i, stretch, cut in zip(missing, new, cuts):
            found[i] = data[start:cut]
            start = cut
            if 0 < i < len(found) - 1 and len(stretch) <= LONGEST_REMEMBERED:
                self.after_space[stretch] = found[i]
        if len(self.after_space) > REMEMBERED:
            self.after_space.clear()
        return b"".join(found)

    def _remembered(self, stretches: list[str]) -> tuple[list[bytes | None], list[int], list[str]]:
        """Known ids of each stretch, and places and texts of those without.

        Ids are known for stretches after a space, which the first hasn't before it.
        """
        found = list(map(self.after_space.get, stretches))
        found[0] = None
        missing = [i for i, ids in enumerate(found) if ids is None]
        return found, missing, [stretches[i] for i in missing]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, text: str, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the character after its last.

        Tokens that share a character, each holding some of its bytes, all cover it.
        """
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1  # of each byte
        ends = np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])
        starts = ends - self.sizes[np.frombuffer(ids, "<u4")]
        return character[starts], character[ends - 1] + 1


@lru_cache(maxsize=2)
def codec(spec: str, quick: bool = False) -> ByteBpe:
    """One codec for each description and worker process.

    With ``quick``, ``tiktoken`` merges by the same vocabulary: the ids are the same, at a
    fifth of the time for text not seen before.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
    return ByteBpe(spec, quick)


def encode(df: DataFrame, spec: str, id_column: str = "doc_id", text_column: str = "text", offsets: bool = False, decoded: bool = False) -> DataFrame:
    """One row per row of ``df``: ``id``, packed ``ids`` of the whole text.

    With ``offsets``, also the arrays ``starts`` and ``ends`` of each token's characters; with
    ``decoded``, also the ``bytes`` that the ids decode to, to check a vocabulary in one pass.
    A null text counts as empty, and an empty text has no ids. Other columns of ``df``
    are not read.
    """
    rows = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    more = ", starts array<bigint>, ends array<bigint>" if offsets else ""
    more += ", bytes binary" if decoded else ""

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec)
        for batch in pieces(batches, "text"):
            ids, starts, ends = [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                ids.append(own.encode(text))
                if offsets:
                    a, b = own.offsets(text, ids[-1])
                    starts.append(a)
                    ends.append(b)
            columns = {"id": batch.column("id"), "ids": pa.array(ids, pa.binary())}
            if offsets:
                columns |= {"starts": pa.array(starts, pa.list_(pa.int64())), "ends": pa.array(ends, pa.list_(pa.int64()))}
            if decoded:
                columns["bytes"] = pa.array(list(map(own.decode, ids)), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)
        own.after_space.clear()

    return rows.mapInArrow(encoded, f"id {kind}, ids binary{more}")


def decode(df: DataFrame, spec: str) -> DataFrame:
    """``df`` (``id``, packed ``ids``) with the ``bytes`` they stand for; null stays null.

    Bytes, not text: a run of ids may begin or end inside a character.
    """
    kind = df.schema["id"].dataType.simpleString()

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec)
        for batch in batches:
            texts = [None if x is None else own.decode(x) for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "ids": batch.column("ids"), "bytes": pa.array(texts, pa.binary())})

    return df.select("id", "ids").mapInArrow(decoded, f"id {kind}, ids binary, bytes binary")


def round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    spec = spec_from_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode(documents(spark, tables_dir), spec, decoded=True).select(
        F.col("id").alias("doc_id"),
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
