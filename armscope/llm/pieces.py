"""SentencePiece token ids with the source bytes that each token stands for.

A SentencePiece model first normalises a text and then splits the result into
pieces.  Here the normalisation follows the model's compiled character map and
notes, for every byte it puts out, where in the source it came from.  Each
piece covers a known number of normalised bytes, so it maps back to an exact
byte span of the original text.

When no piece of a BPE model can reach across a word's start, words are
encoded one by one and remembered, which gives the same ids much faster than
encoding whole texts.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from armscope.llm.words import slices
from armscope.sources.tables import read_table

SPACE = "▁"
#: Words remembered per task before the memory is emptied.
REMEMBERED_WORDS = 200_000
_CHUNK = re.compile(r" +[^ \n]*|\n[^ \n]*|[^ \n]+")


class Normalizer:
    """Longest-prefix replacement through a model's compiled character map, with source positions."""

    def __init__(self, spec):
        self.spec, blob = spec, spec.precompiled_charsmap
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self._units = np.frombuffer(blob[4:4 + size], "<u4").tolist()
        self._replacements = blob[4 + size:]

    def _longest(self, data: bytes, at: int) -> tuple[int, int]:
        """Length of the longest entry of the map that starts here, and where its replacement is stored."""
        units, best = self._units, (0, 0)
        offset = lambda u: (u >> 10) << ((u & 512) >> 6)
        node = offset(units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = units[node] if node < len(units) else 0
            if unit & 0x800000FF != data[i]:
                break
            node ^= offset(unit)
            if unit & 256:
                best = i + 1 - at, units[node] & 0x7FFFFFFF
        return best

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each position between them (ends included) the source byte."""
        data = text.encode("utf-8", "replace")
        if not self._units:
            parts, lengths = data, None
            sources = np.arange(len(data) + 1)
        else:
            out, source, i = bytearray(), [], 0
            while i < len(data):
                n, stored = self._longest(data, i)
                if n:
                    new = self._replacements[stored:self._replacements.index(b"\0", stored)]
                else:
                    n = 1
                    while i + n < len(data) and data[i + n] & 0xC0 == 0x80:
                        n += 1
                    new = data[i:i + n]
                out += new
                source += [i] * len(new)
                i += n
            parts, sources = bytes(out), np.array([*source, len(data)])
        values = np.frombuffer(parts, np.uint8)
        blank = values == 32
        if self.spec.remove_extra_whitespaces and len(values):
            kept = ~(blank & np.concatenate([[True], blank[:-1]]))
            if kept.any() and blank[np.flatnonzero(kept)[-1]]:
                kept[np.flatnonzero(kept)[-1]] = False
            end = sources[len(values)]
            sources = np.append(sources[:-1][kept], end)
            values, blank = values[kept], blank[kept]
        if not len(values):
            return b"", sources[-1:]
        mark = SPACE.encode()
        widths = np.where(blank, len(mark), 1)
        first = len(mark) if self.spec.add_dummy_prefix else 0
        moved = np.concatenate([np.full(first, sources[0]), np.repeat(sources[:-1], widths), sources[-1:]])
        normalized = (mark if first else b"") + values.tobytes().replace(b" ", mark)
        while self.spec.remove_extra_whitespaces and normalized.endswith(mark):
            normalized = normalized[:-len(mark)]
        return normalized, np.append(moved[:len(normalized)], moved[-1])


class Encoder:
    """Ids, byte spans and decoded text as one model gives them."""

    def __init__(self, model: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.normalize = Normalizer(spec)
        pieces = [p.piece for p in proto.pieces]
        #: Normalised bytes that each piece covers; control pieces cover none.
        self._widths = np.array([{3: 0, 6: 1}.get(p.type, len(p.piece.encode())) for p in proto.pieces], np.int64)
        self._by_word = (
            proto.trainer_spec.model_type == proto.trainer_spec.BPE and spec.add_dummy_prefix
            and not spec.remove_extra_whitespaces and not spec.precompiled_charsmap and spec.escape_whitespaces
            and not any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in pieces)
            and all(p.type in (1, 2, 3, 6) for p in proto.pieces))
        self._known: dict[str, bytes] = {}
        self._begin, self._end = (array("i", [i]).tobytes() for i in (self._library.bos_id(), self._library.eos_id()))

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of words that follow others in a text."""
        words = sorted(words)
        # The library puts a blank before every input: it is the word's own, or stands before a line break.
        for word, ids in zip(words, self._library.encode([w.removeprefix(" ") for w in words], num_threads=1)):
            self._known[word] = array("i", ids[1:] if word[0] == "\n" else ids).tobytes()
        if " " in words:
            self._known[" "] = array("i", [self._library.piece_to_id(SPACE)]).tobytes()

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text with the begin and end id, as 32-bit numbers."""
        split = [_CHUNK.findall(t) if self._by_word and SPACE not in t else None for t in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        if new := {w for words in split if words for w in words[1:]}.difference(self._known):
            self._learn(new)
        rows = []
        for text, words in zip(texts, split):
            first = words[0] if words else text
            inner = [self._library.encode(first, return_type="numpy", num_threads=1).tobytes()] if first else []
            inner += [self._known[w] for w in words[1:]] if words else []
            rows.append(np.frombuffer(self._begin + b"".join(inner) + self._end, "<u4"))
        return rows

    def ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """Where in the text's UTF-8 bytes each token ends; it starts where the one before ended."""
        normalized, sources = self.normalize(text)
        covered = np.cumsum(self._widths[ids])
        if self._widths[ids[1:-1]].sum() != len(normalized):
            return self._library_ends(text, ids)
        return sources[covered].astype("<u4")

    def _library_ends(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For a text with unknown pieces, which the model gives no width."""
        pieces = self._library.encode(text, return_type="proto").pieces
        return np.array([0, *[p.end for p in pieces], len(text.encode())], "<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self._library.decode(ids.astype(np.int32))


@lru_cache(maxsize=2)
def _encoder(name: str) -> Encoder:
    with open(SparkFiles.get(name), "rb") as file:
        return Encoder(file.read())


def encoded(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, token_ids, token_ends and decoded for each row of docs.

    token_ids are little-endian unsigned 32-bit numbers, begin and end id
    included; token_ends, of the same form, give the source byte at which each
    token ends.  decoded is the text that the ids give back.  A null or empty
    text has just the begin and end ids.  The model file is sent to every
    executor; its size does not depend on the data.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in slices(batches):
            rows = []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for text, ids in zip(texts, encoder.ids(texts)):
                rows.append((ids.tobytes(), encoder.ends(text, ids).tobytes(), encoder.decode(ids)))
            a, b, c = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(c, pa.string())],
                ["doc_id", "token_ids", "token_ends", "decoded"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, token_ids binary, token_ends binary, decoded string")


def piece_round_trip(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Fingerprints of every document's token ids and of the text decoded from them.

    model_file defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded(read_table(spark, root, "documents"), model_file).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
