"""SentencePiece BPE encoding by a table of prefixes, and token counts by batch encoding.

Encoding method: every prefix of a text has one BPE encoding, and the encoding of a longer prefix is that of a shorter
one plus one token. So it is enough to store each prefix's last token. The vocabulary's automaton gives the tokens that
end at a position; the right one is the one that may stand after the last token of the prefix before it. Two tokens may
stand side by side if no merge across their border would have come before the merges that made them. The ids are then
read off backwards from the whole text's last token.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from pathlib import Path

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from evpulse.llm.common import by_bytes, read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Encoded stretches that a worker keeps, and the longest one kept.
KEPT, KEPT_CHARS = 250_000, 48
#: Tokens that a document may have in the token report before it counts as too long.
TOKEN_LIMIT = 4096


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


#: A space after another character and before more text: no token reaches over it from the left.
SAFE_CUT = re.compile(f"(?<=[^ {SPACE}]) (?!\\Z)")


def cut(text: str) -> list[str]:
    """Parts that can be encoded one by one; each is encoded with the space that stood before it."""
    parts = text.split(" ")
    return SAFE_CUT.split(text) if "" in parts or SPACE in text else parts


class PieceEncoder:
    """Encodes text as the sentencepiece library does with a BPE model that has an identity normaliser, a leading space
    added to every text, and byte tokens for unknown characters."""

    def __init__(self, model: bytes):
        self.library = lib = SentencePieceProcessor(model_proto=model)
        if lib.normalize("x  ﬁ ") != f"{SPACE}x{SPACE * 2}ﬁ{SPACE}":
            raise ValueError("the model must leave characters as they are and add a leading space")
        names = lib.id_to_piece(list(range(lib.vocab_size())))
        self.names = names
        self.bytes = {int(p[1:-1], 16): i for i, p in enumerate(names) if lib.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model must have a token for every byte")
        self.ids = {p: i for i, p in enumerate(names) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))}
        self.rank = [-lib.get_score(i) for i in range(len(names))]
        self.runs = sorted((len(p) for p in self.ids if not p.strip(SPACE)), reverse=True)
        if any(SPACE in p[1:] and p.strip(SPACE) for p in self.ids) or any(self._run(n) != lib.encode(" " * (n - 1) + "\n")[:-1] for n in range(1, 3 * self.runs[0])):
            raise ValueError("a token may hold a space only at its start, and runs of spaces must take the longest tokens first")
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.lengths = [len(p) for p in names]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if (piece == SPACE or piece.strip(SPACE)) and self._derive(piece, i):
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.kept: dict[str, tuple[int, ...]] = {}
        self.digits = list(map(str, range(len(names))))
        #: Characters that some token holds side by side; elsewhere a text can be cut.
        self.joined = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in self.ids))
        self.special = re.compile(f"[ {SPACE}{alone}]").search
        self.stretches = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else "")).findall

    def _derive(self, piece: str, i: int) -> bool:
        """Whether merging makes ``piece`` from its characters; stores the two tokens that the last merge joins."""
        parts, last = list(piece), None
        while len(parts) > 1:
            options = [(self.rank[m], k, m) for k in range(len(parts) - 1) if (m := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not options:
                return False
            _, k, m = min(options)
            last = (self.ids.get(parts[k], -1), self.ids.get(parts[k + 1], -1))
            parts[k : k + 2] = [self.names[m]]
        self.halves[i] = last
        return True

    def _side_by_side(self, a: int, b: int) -> bool:
        """Undoes the merges that made a and b, latest first, and looks for a merge across the border that came sooner."""
        bound = float("inf")
        later = False
        while True:
            across = self.ids.get(self.names[a] + self.names[b])
            if across is not None and (self.rank[across] < bound or later and self.rank[across] == bound):
                return False
            x, y = self.halves[a], self.halves[b]
            if x is None and y is None:
                return True
            # Of two equal merges the left one comes first.
            later = x is None or y is not None and self.rank[b] >= self.rank[a]
            if later:
                bound, b = self.rank[b], y[0]
            else:
                bound, a = self.rank[a], x[1]

    def _run(self, spaces: int) -> list[int]:
        ids = []
        for n in self.runs:
            times, spaces = divmod(spaces, n)
            ids += [self.ids[SPACE * n]] * times
        return ids

    def _word(self, text: str) -> list[int]:
        """Ids of a stretch with one leading space at most."""
        size, fits, lengths = len(self.names), self.fits, self.lengths
        last = [-1] * (len(text) + 1)
        for end, token in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - lengths[token]
            if start and (before := last[start]) >= 0:
                pair = before * size + token
                if (fit := fits.get(pair)) is None:
                    fit = fits[pair] = self._side_by_side(before, token)
                if not fit:
                    continue
            last[end] = token
        ids, at = [], len(text)
        while at:
            if (token := last[at]) >= 0:
                ids.append(token)
                at -= lengths[token]
            else:
                at -= 1
                ids.extend(self.bytes[b] for b in reversed(text[at].encode()))
        ids.reverse()
        return ids

    def _stretch(self, text: str) -> list[int]:
        """Runs of spaces merge last, from the left, after a word has taken its own space."""
        word = text.lstrip(SPACE)
        spaces = len(text) - len(word)
        ids = self._word(SPACE + word if spaces else word) if word else []
        if spaces > 1 or not word:
            taken = bool(word) and ids[0] != self.ids[SPACE]
            ids = self._run(spaces - taken) + (ids if taken else ids[1:])
        return ids

    def _part(self, text: str) -> tuple[int, ...]:
        """Ids of a part that a space precedes; those of parts of usual length are kept."""
        if (found := self.kept.get(text)) is not None:
            return found
        if self.special(text) or not text:
            found = tuple(chain.from_iterable(map(self._stretch, self.stretches(SPACE + text.replace(" ", SPACE)))))
        elif 1 < len(text) <= KEPT_CHARS and text[-2:] not in self.joined:
            found = (*self._part(text[:-1]), *self._word(text[-1]))
        else:
            found = tuple(self._word(SPACE + text))
        if len(text) <= KEPT_CHARS:
            self.kept[text] = found
        return found

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        if not text:
            return []
        if len(self.kept) > KEPT:
            self.kept.clear()
        if len(self.fits) > 2 * KEPT:
            self.fits.clear()
        parts = cut(text)
        found = list(map(self.kept.get, parts))
        if None in found:
            found = [self._part(p) if x is None else x for x, p in zip(found, parts)]
        return list(chain.from_iterable(found))


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each worker process, kept from task to task."""
    return PieceEncoder(model)


@lru_cache(maxsize=1)
def library(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def encode_texts(docs: DataFrame, model_file: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, ids, n_tokens, ids_sha256, decoded_sha256) of every row of ``docs`` (doc_id, text).

    ids holds the whole text's token ids (left out if ``with_ids`` is false); the first hash is of the decimal ids joined
    by commas, the second of the text that the ids decode to. A null or empty text has no ids; rows with null or repeated
    doc_ids are encoded like others; further columns are ignored. The model file's bytes go to the executors.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model.value)
        for batch in by_bytes(batches, "text", 2 << 20):
            rows = []
            for text in pc.fill_null(batch.column("text"), "").to_pylist():
                ids = pieces.encode(text)
                decoded = sha256(pieces.library.decode(ids).encode()).hexdigest()
                rows.append((ids if with_ids else None, len(ids), sha256(",".join(map(pieces.digits.__getitem__, ids)).encode()).hexdigest(), decoded))
            kinds = (pa.list_(pa.int32()), pa.int64(), pa.string(), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"])
        # The worker may go on to other work, which needs the memory.
        pieces.kept.clear()
        pieces.fits.clear()

    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out if with_ids else out.drop("ids")


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of ``docs`` (doc_id, text).

    Whole texts are cut at safe places, and the library encodes the distinct parts of a batch in one call; only lengths
    are kept. Batches hold a fixed number of bytes, not of rows. A null or empty text has no tokens.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            texts = [cut(t) for t in pc.fill_null(batch.column("text"), "").to_pylist()]
            parts = list(set(chain.from_iterable(texts)))
            tokens = {}
            for i in range(0, len(parts), 20_000):
                some = parts[i : i + 20_000]
                tokens.update(zip(some, map(len, library(model.value).encode(some, num_threads=1))))
            counts = pa.array([sum(map(tokens.__getitem__, t)) for t in texts], pa.int64())
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, counts], names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashes of every document's token ids and of their decoded text, to compare tokenised corpora across systems."""
    return encode_texts(read_table(spark, tables_dir, "documents"), default_model(), with_ids=False)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context length."""
    return count_tokens(read_table(spark, tables_dir, "documents"), default_model())
