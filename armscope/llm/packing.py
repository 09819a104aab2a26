"""Packing documents into training sequences of one length, with few documents cut and next to no padding.

Full windows of long documents are sequences of their own; what is left of each
document is shorter than a window.  Packing those rests needs only their
histogram, a table of fewer than WINDOW rows, however many documents there are:

1. Shallow combinations of lengths that fill a window exactly are enumerated.
2. Non-negative least squares finds how often to repeat each, so that together
   they use up the histogram as well as they can.
3. The counts are rounded, and more combinations are taken greedily while the
   lengths last.  Rests in combinations stay whole.
4. All others are laid end to end and cut at every full window, so only the very
   last sequence is padded.

A document finds its place from its rank among the rests of equal length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from armscope.llm.running import SUM, running
from armscope.llm.tables import stored
from armscope.llm.words import slices
from armscope.sources.tables import read_table

WINDOW = 2048
#: Id that ends each document.
END_ID = 1
#: A combination is one length repeated up to this often, and one filling length.
REPEATS = 8
#: Steps of the least-squares solution.
STEPS = 500
#: Words remembered per task before the memory is emptied.
REMEMBERED_WORDS = 400_000
#: Text bytes encoded at once: the more, the fewer words are looked up again.
ENCODED_BYTES = 4 << 20
#: Stands between new words that are encoded together; it should be one token that texts hardly use.
_BETWEEN = "\x01"
#: A Latin letter and the ASCII mark after it; not the dotted capital I, whose lower case ends in an accent of its own.
_ENDED = r"([a-zA-Z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}])([!-/:-@\[-`{-~])"
#: Accents of their own, which may merge with the letter before them in one case only.
_ACCENTS = r"[\x{300}-\x{36F}]"


class WordEncoder:
    """Token ids of whole texts by a tokenizer that joins neither words across blanks nor letters with marks.

    Texts are cut into words at blanks and before marks, and each distinct word
    is looked up once for many texts.  Words are remembered.  New ones are
    encoded together, which is much faster than one by one, and parted again:
    words of letters only at the tokens that end a word (their names end with
    `</w>`), others at a rare token put between them.  Lower-case ASCII words
    skip normalisation, where the tokenizer gives the same ids without it.
    """

    def __init__(self, file: str):
        self._library = Tokenizer.from_file(file)
        vocabulary = self._library.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._plain = Tokenizer.from_file(file)
        self._plain.normalizer, self._plain.pre_tokenizer = normalizers.Sequence([]), pre_tokenizers.WhitespaceSplit()
        sample = " ".join([*ascii_lowercase, ascii_lowercase])
        if not np.array_equal(self._encoded(sample), self._encoded(sample, self._plain)):
            self._plain = self._library
        self._between = self._encoded(_BETWEEN)
        self._known: dict[str, bytes] = {}
        normalizer = self._library.normalizer
        self._lowers = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        special = [re.escape(t.content) for t in self._library.get_added_tokens_decoder().values()]
        self._uncut = "(?i)" + "|".join([_ACCENTS, *special])

    def _encoded(self, text: str, library: Tokenizer | None = None) -> np.ndarray:
        return np.array((library or self._library).encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, new: list[str]) -> None:
        plain, letters, others = [], [], []
        for w in new:
            (others if not w.isalpha() else plain if w.isascii() and w.islower() else letters).append(w)
        for words, library in ((plain, self._plain), (letters, self._library)):
            ids = self._encoded(" ".join(words), library)
            ends = np.flatnonzero(self._last[ids]) + 1
            self._part(words, ids, np.append(0, ends[:-1]), ends)
        ids = self._encoded(f" {_BETWEEN} ".join(others))
        cuts = np.flatnonzero(ids == self._between[0])
        self._part(others, ids, np.append(0, cuts + len(self._between)), np.append(cuts, len(ids)))

    def _part(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(ends) != len(words):  # letters that normalisation splits, or the rare token in a word
            self._known.update([(w, self._encoded(w).tobytes()) for w in words])
            return
        data = ids.tobytes()
        self._known.update([(w, data[a:b]) for w, a, b in zip(words, (4 * starts).tolist(), (4 * ends).tolist())])

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Each text's words, in lower case if that makes no difference; special tokens stay whole."""
        cut = pc.replace_substring_regex(pc.ascii_lower(texts) if self._lowers else texts, _ENDED, r"\1 \2")
        return pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(texts, self._uncut), texts, cut))

    def ids(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as little-endian unsigned 32-bit numbers, without special tokens; none for null."""
        words = self._words(texts.fill_null(""))
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        if new := [w for w in distinct if w not in self._known]:
            self._learn(new)
        ids = pa.array([self._known[w] for w in distinct], pa.binary()).take(coded.indices)
        # The words of a text follow each other, and so do their ids.
        bounds = np.frombuffer(ids.buffers()[1], np.int32)[words.offsets.to_numpy()] if len(ids) else np.zeros(len(texts) + 1, np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds), ids.buffers()[2]])


@lru_cache(maxsize=2)
def _encoder(name: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordEncoder(SparkFiles.get(name))


def combinations(window: int = WINDOW, repeats: int = REPEATS) -> np.ndarray:
    """Rows (times, length, filler) with times * length + filler = window; filler is 0 where none is needed."""
    rows = [(k, n, window - k * n) for k in range(1, repeats + 1) for n in range(1, window // k + 1)
            if n < window and window - k * n != n and (k > 1 or 2 * n > window)]
    return np.array(rows, np.int64).reshape(-1, 3)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to use each combination: the non-negative least-squares fit of the lengths used to the histogram.

    Accelerated projected gradient steps; histogram[n] counts the rests of length n.
    """
    times, length, filler = combos.T
    filled = filler > 0

    def used(x: np.ndarray) -> np.ndarray:
        return (np.bincount(length, times * x, len(histogram))
                + np.bincount(filler[filled], x[filled], len(histogram)))

    def gradient(x: np.ndarray) -> np.ndarray:
        miss = used(x) - histogram
        return times * miss[length] + np.where(filled, miss[filler], 0)

    # No eigenvalue exceeds the largest row sum times the largest column sum.
    bound = used(np.ones(len(combos))).max() * (times.max() + 1)
    x = ahead = np.zeros(len(combos))
    t = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead - gradient(ahead) / bound)
        following = (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, ahead, t = new, new + (t - 1) / following * (new - x), following
    return x


def plan(histogram: np.ndarray, first: int = 0) -> pd.DataFrame:
    """Where the rests of each length go: one row for each run of ranks that is packed alike.

    Columns: length, rank (the run's first), times (rests of it per sequence),
    sequence and start (of the run's first rest), on_line.  Rests on the line
    lie end to end from `start` in sequence `sequence` on.  `first` is the first free sequence.
    """
    window = len(histogram)
    left, taken, rows = histogram.astype(np.int64), np.zeros(window, np.int64), []
    combos = combinations(window)
    fit = repeat_counts(histogram, combos)
    order = np.argsort(-fit, kind="stable")
    for most in (np.rint(fit).astype(np.int64), np.full(len(combos), left.sum())):
        for i in order:
            times, length, filler = combos[i].tolist()
            n = min(int(most[i]), int(left[length]) // times, int(left[filler]) if filler else int(most[i]))
            if n <= 0:
                continue
            for size, each, start in ((length, times, 0), (filler, 1, times * length)):
                if size:
                    rows.append((size, int(taken[size]), each, first, start, False))
                    taken[size] += n * each
                    left[size] -= n * each
            first += n
    start = 0
    for length in np.flatnonzero(left).tolist():
        rows.append((length, int(taken[length]), 1, first, start, True))
        start += length * int(left[length])
    return pd.DataFrame(rows, columns=["length", "rank", "times", "sequence", "start", "on_line"]).sort_values(
        ["length", "rank"], ignore_index=True)


def _run_of(runs: pd.DataFrame):
    """A column function: the row of the plan that a rest's length and rank belong to."""
    lengths, ranks = runs["length"].to_numpy(np.int64), runs["rank"].to_numpy(np.int64)
    bounds = np.searchsorted(lengths, np.arange(WINDOW + 1))

    @F.pandas_udf("int")
    def run(length: pd.Series, rank: pd.Series) -> pd.Series:
        n, r = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        order = np.lexsort((r, n))
        out = np.full(len(n), -1, np.int32)
        cuts = np.append(np.flatnonzero(np.diff(n[order], prepend=-1)), len(n))
        for a, b in zip(cuts, cuts[1:]):
            rows, size = order[a:b], n[order[a]]
            low, high = bounds[size], bounds[size + 1]
            out[rows] = low + np.searchsorted(ranks[low:high], r[rows], "right") - 1
        return pd.Series(out)

    return run


def tokenized(docs: DataFrame, tokenizer_file: str, doc_id: str, text: str) -> DataFrame:
    """row (a number of its own), doc_id, ids and n_tokens of each document; the end id is included."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name, end = os.path.basename(tokenizer_file), np.array([END_ID], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in slices(batches, size=ENCODED_BYTES):
            ids = pc.binary_join_element_wise(encoder.ids(batch.column(1)), end, b"")
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids binary").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


def packed(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents in sequences of WINDOW tokens: one row for each piece of a document.

    start and length say which of its document's doc_tokens tokens a piece has,
    token_ids are these (little-endian unsigned 32-bit numbers), and sequence_id
    and offset say where they go.  Sequences have no gaps; at most one is not full.

    A null or empty text has just the end id.  Each row of docs is a document of
    its own, also where rows repeat.  Other columns are ignored, and an empty
    table gives no rows.  The tokenizer file is sent to every executor.
    """
    spark = docs.sparkSession
    tokens = stored(tokenized(docs, tokenizer_file, doc_id, text), "token-ids")
    sizes = tokens.select("row", F.floor(F.col("n_tokens") / WINDOW).alias("full"), (F.col("n_tokens") % WINDOW).alias("rest"))
    written_by = F.shiftright("row", 33)  # the task that numbered the row
    numbered = running(sizes, [], written_by, ["row"], SUM, upto=F.col("full"))
    ranked = stored(running(numbered, ["rest"], written_by, ["row"], SUM, rank=F.lit(1)), "rest-ranks")
    histogram = np.zeros(WINDOW, np.int64)
    for rest, n in ranked.where("rest > 0").groupBy("rest").count().collect():
        histogram[rest] = n
    runs = plan(histogram, first=ranked.agg(F.sum("full")).first()[0] or 0)
    # At most two rows per combination and pass, and one per length.
    known = F.broadcast(spark.createDataFrame(list(runs.reset_index().itertuples(index=False, name=None)),
                                              "run int, length long, first_rank long, times long, sequence long, start long, on_line boolean"))
    run = F.when(F.col("rest") > 0, _run_of(runs)("rest", F.col("rank") - 1))
    placed = ranked.withColumn("run", run).join(known, "run", "left")

    def piece(start, length, sequence, offset):
        return F.struct(*[c.cast("long").alias(n) for c, n in (
            (start, "start"), (length, "length"), (sequence, "sequence_id"), (offset, "offset"))])

    full, rest = F.col("full"), F.col("rest")
    begin, nth = full * WINDOW, F.col("rank") - 1 - F.col("first_rank")
    whole = F.when(full > 0, F.transform(F.sequence(F.lit(0).cast("long"), full - 1), lambda k: piece(
        k * WINDOW, F.lit(WINDOW), F.col("upto") - full + k, F.lit(0)))).otherwise(F.array())
    at = F.col("start") + nth * rest
    room = WINDOW - at % WINDOW
    line = F.col("sequence") + F.floor(at / WINDOW)
    combined = F.array(piece(begin, rest, F.col("sequence") + F.floor(nth / F.col("times")),
                             F.col("start") + nth % F.col("times") * rest))
    laid = F.when(rest <= room, F.array(piece(begin, rest, line, at % WINDOW))).otherwise(
        F.array(piece(begin, room, line, at % WINDOW), piece(begin + room, rest - room, line + 1, F.lit(0))))
    last = F.when(rest == 0, F.array()).when(F.col("on_line"), laid).otherwise(combined)
    pieces = placed.select("row", F.concat(whole, last).alias("pieces"))
    cut = tokens.join(pieces, "row").select("doc_id", "ids", "n_tokens", F.explode("pieces").alias("p"))
    return cut.select("doc_id", "p.start", "p.length",
                      F.col("ids").substr((F.col("p.start") * 4 + 1).cast("int"), (F.col("p.length") * 4).cast("int")).alias("token_ids"),
                      F.col("n_tokens").alias("doc_tokens"), "p.sequence_id", "p.offset")


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with its place among the training sequences and a checksum of its ids.

    tokenizer_file defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(read_table(spark, root, "documents"), tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
