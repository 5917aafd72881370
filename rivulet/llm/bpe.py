"""Byte-level BPE by forced boundaries.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can never be
merged over, so the text may be cut there for certain. Texts are cut at all such pairs and
between the words of the tokenizer's split pattern, the fragments are encoded on their own with
the tokenizer's merge rules, and the ids are put together again. The result equals the encoding
of the whole text. Fragments repeat, so each different one of a batch of texts is looked up once,
and most of them come from a bounded cache.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from rivulet.llm.texts import map_rows, read_documents, spread_scan, whole_text

#: What a character is to the split pattern of byte-level BPE vocabularies:
#: 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
OTHER, LETTER, NUMBER, SPACE, END = range(5)
SHORT_FORM = re.compile("'(?:[stmd]|re|ve|ll)")
#: Ends each text of a batch. It is a lone surrogate, which no text holds.
TEXT_END = "\ud800"

#: How many fragments a Python worker keeps, about 160 bytes each.
CACHED = 1_000_000


@functools.cache
def character_kinds(planes: int) -> np.ndarray:
    """The kind of each character of the first planes of Unicode, as the tokenizers library sees it."""
    kinds = np.full(planes << 16, OTHER, np.uint8)
    every = "".join("\0" if 0xD800 <= c < 0xE000 else chr(c) for c in range(len(kinds)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for _, (start, stop) in Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(every):
            kinds[start:stop] = kind
    kinds[0xD800:0xE000] = END
    return kinds


def word_starts(text: str) -> np.ndarray:
    """Whether a word of the split pattern starts at each character of texts that end with TEXT_END."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_kinds((int(points.max()) >> 16) + 1)[points]
    starts = kinds == END
    starts[0] = True
    starts[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before a word stands apart from the others, and a blank belongs to the word.
    last = (kinds[:-1] == SPACE) & (kinds[1:] < SPACE)
    starts[:-1] |= last
    starts[1:] &= ~(last & (points[:-1] == ord(" ")))
    short = np.array([m.span() for m in SHORT_FORM.finditer(text)], np.int64).reshape(-1, 2)
    short = short[starts[short[:, 0]]]
    starts[short[:, 0] + 1] = False
    starts[short[:, 1]] = True
    return starts


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(rest)}


class ForcedBoundaryEncoder:
    """Encodes texts as the tokenizer in ``path`` does without added special tokens.

    ``cached`` bounds the cache, and with it the memory of a task.
    """

    def __init__(self, path: str, cached: int = CACHED):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        letters = byte_letters()
        #: Turns bytes, read as Latin-1, into the letters of the vocabulary.
        self.to_letters = str.maketrans({chr(b): c for b, c in letters.items()})
        added = self.tokenizer.get_added_tokens_decoder()
        if len(added) > 2047:
            raise ValueError(f"{path} has more than 2047 special tokens")
        #: A lone surrogate stands for each special token while a text is cut.
        self.special = {t.content: chr(ord(TEXT_END) + k) for k, t in enumerate(added.values(), 1)}
        self.special_at = re.compile("|".join(map(re.escape, self.special))) if self.special else None
        self.stand_ins = {self.special[t.content].encode("utf-8", "surrogatepass"): np.uint32(i).tobytes()
                          for i, t in added.items()} | {TEXT_END.encode("utf-8", "surrogatepass"): b""}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        to_byte = {c: b for b, c in letters.items()}
        self.token_bytes = np.empty(max([*vocabulary.values(), *added]) + 1, dtype=object)
        self.token_bytes[:] = b""
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token)
        for i, t in added.items():
            self.token_bytes[i] = t.content.encode()
        #: ``joined[a, b]``: some token, or what stands for one, holds byte b right after byte a.
        self.joined = np.zeros((256, 256), bool)
        for token in [*self.token_bytes[list(vocabulary.values())], *self.stand_ins]:
            for a, b in zip(token, token[1:]):
                self.joined[a, b] = True
        self.limit = cached
        #: Ids by fragment.
        self.by_piece: dict[bytes, bytes] = {}

    def _learn(self, piece: bytes) -> bytes:
        """Encode a fragment and keep its ids."""
        ids = self.stand_ins.get(piece)
        if ids is None:
            letters = piece.decode("latin-1").translate(self.to_letters)
            ids = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        self.by_piece[piece] = ids
        return ids

    def _cut(self, text: str) -> pa.DictionaryArray:
        """The fragments of texts that end with TEXT_END."""
        raw = text.encode("utf-8", "surrogatepass")
        data = np.frombuffer(raw, np.uint8)
        starts = np.ones(len(data) + 1, bool)
        starts[1:-1] = ~self.joined.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        starts[np.flatnonzero((data & 0xC0) != 0x80)[word_starts(text)]] = True
        places = np.flatnonzero(starts)
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places) - 1,
                                                [None, pa.py_buffer(places), pa.py_buffer(raw)]).dictionary_encode()

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text."""
        if not texts:
            return []
        text = TEXT_END.join([*texts, ""])
        if self.special_at:
            text = self.special_at.sub(lambda m: self.special[m[0]], text)
        pieces = self._cut(text)
        codes, found = pieces.indices.to_numpy(), pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self.by_piece.get
        ids = [i if (i := known(p)) is not None else self._learn(p) for p in found]
        if len(self.by_piece) > self.limit:
            # What this batch holds is likely to come again.
            self.by_piece = dict(zip(found[:self.limit], ids))
        # All ids of the batch's different fragments in a row are read in the order of the texts.
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        taken = sizes[codes]
        ends = np.cumsum(taken)
        shift = (np.cumsum(sizes) - sizes)[codes] - (ends - taken)
        every = np.frombuffer(b"".join(ids), np.uint32)[np.repeat(shift, taken) + np.arange(ends[-1])]
        text_end = found.index(TEXT_END.encode("utf-8", "surrogatepass"))
        return np.split(every, ends[codes == text_end][:-1])

    def encode(self, text: str) -> np.ndarray:
        """The ids of one whole text."""
        return self.encode_all([text])[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included."""
        return b"".join(self.token_bytes[ids]).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def shared_encoder(path: str, cached: int = CACHED) -> ForcedBoundaryEncoder:
    """One encoder for all tasks of a Python worker, so that its caches stay warm."""
    return ForcedBoundaryEncoder(path, cached)


def byte_bpe_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, tokenizer: str, column: str = "text", cached: int = CACHED) -> DataFrame:
    """Add ``ids`` (array of token ids) and ``decoded`` (the text made from them) to ``docs``.

    Null and empty texts have no ids and decode to the empty text. Columns of ``docs`` named
    ``ids`` or ``decoded`` are replaced. Repeated rows are encoded one by one. Python workers outlive
    the job, and so do their caches; a smaller ``cached`` leaves more memory to what runs next.
    """
    kept = [c for c in docs.columns if c.lower() not in ("ids", "decoded")]

    def make():
        encoder = shared_encoder(tokenizer, cached)

        def work(rows: list[dict]) -> list[dict]:
            for row, ids in zip(rows, encoder.encode_all([r[column] or "" for r in rows])):
                row["ids"], row["decoded"] = ids.astype(np.int32), encoder.decode(ids)
            return rows

        return work

    plain = docs.select(*kept)
    ddl = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema),
                     "ids array<int>", "decoded string"])
    return map_rows(plain, make, ddl, rows_at_once=64)


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_documents(spark, tables).select("doc_id", whole_text().alias("text"))
    coded = encode_texts(spread_scan(docs), byte_bpe_path())
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
