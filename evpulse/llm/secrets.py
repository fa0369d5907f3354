"""Secret scan with built-in column functions only: known formats, and strings that look random.

Method: candidate strings are scored by the Shannon entropy of a window that slides over them. The window's character
counts change by one character in and one out per step, and the entropy follows from those two counts. Each class of
characters has its own threshold, and an allow-list drops what is random by design but not secret.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.llm.common import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which spans with the same start are listed, with the pattern of each.
KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}", "entropy": r"[A-Za-z0-9+/_=-]{20,}"}
BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED = 6
REPLACEMENT = "[SECRET]"


@dataclass(frozen=True)
class EntropyRule:
    """Candidates that match ``chars`` are secrets if some window has ``bits`` of entropy per character."""

    chars: str
    bits: float


#: Characters of the window.
WINDOW = 20
#: The first rule whose class a candidate belongs to decides. With one digit or none, mixed case must break up into
#: pieces that names made of words seldom have: a capital soon after another, and four consonants in a row. Letters of a
#: single case are in no class, since their entropy is that of words.
RULES = (
    EntropyRule(r"^(?=.*[0-9])(?=.*[a-fA-F])([0-9a-f]+|[0-9A-F]+)$", 3.0),
    EntropyRule(r"^(?=.*[0-9].*[0-9])(?=.*[A-Za-z]).+$", 3.5),
    EntropyRule(r"^(?=.*[A-Z][a-z]{1,2}[A-Z])(?=.*(?i:[b-df-hj-np-tv-xz]{4})).+$", 3.7),
)
#: Placeholders and UUIDs.
ALLOWED = (
    r"(?i)example|sample|placeholder|dummy|changeme|x{6}|0123456789|abcdefgh",
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
)
#: Paths and names made of plain words and short numbers are joined by one of JOINTS and never match MIXED. (One pattern for
#: the whole name would repeat a group, which overflows the stack of Java's matcher on long names.)
JOINTS, MIXED = r"[/_=-]", r"^[/_=-]|[/_=-]$|\+|[A-Za-z][0-9]|[0-9][A-Za-z]|[0-9]{5}"
SPAN = "struct<start:int,kind:int,stop:int>"
BLOCK = 256


def collected(items: Column, start: Column, step, item, kind: str) -> Column:
    """Folds an array and keeps one result per item. Results gather in small blocks, so long arrays stay fast."""
    empty = F.array().cast(f"array<{kind}>")
    zero = F.struct(start.alias("at"), F.array().cast(f"array<array<{kind}>>").alias("done"), empty.alias("block"))

    def fold(state: Column, x: Column) -> Column:
        block, full = F.concat(state["block"], F.array(item(state["at"], x))), F.size(state["block"]) >= BLOCK - 1
        return F.struct(step(state["at"], x).alias("at"), F.when(full, F.concat(state["done"], F.array(block))).otherwise(state["done"]).alias("done"), F.when(full, empty).otherwise(block).alias("block"))

    return F.aggregate(items, zero, fold, lambda s: F.flatten(F.concat(s["done"], F.array(s["block"]))))


def located(text: Column, pattern: str, kind: int, found: Column) -> Column:
    """Spans, in characters, of all matches ``found`` of ``pattern``: the text between matches gives their distances."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"))
    begin = lambda at, x: at + x["gap"]
    stop = lambda at, x: begin(at, x) + F.length(x["match"])
    span = lambda at, x: F.struct(begin(at, x).alias("start"), F.lit(kind).alias("kind"), stop(at, x).alias("stop"), x["match"].alias("match"))
    return F.when(F.size(found) > 0, collected(pairs, F.lit(0), stop, span, "struct<start:int,kind:int,stop:int,match:string>"))


def window_entropy(text: Column, width: int = WINDOW) -> Column:
    """The highest entropy, in bits per character, of any ``width`` successive characters of an ASCII string."""
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)
    codes = F.transform(F.split(text, ""), F.ascii)
    left = F.slice(F.concat(F.array_repeat(F.lit(-1), width), codes), 1, F.size(codes))
    steps = F.arrays_zip(codes.alias("new"), left.alias("old"), F.sequence(F.lit(1), F.size(codes)).alias("at"))
    zero = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))

    def slide(s: Column, x: Column) -> Column:
        new, old = x["new"], x["old"]
        change = lambda n, i: n + F.when(i == new, 1).otherwise(0) - F.when(i == old, 1).otherwise(0)
        more, less = F.element_at(s["counts"], new + 1), F.element_at(s["counts"], F.greatest(old, F.lit(0)) + 1)
        total = s["sum"] + F.when(new == old, 0.0).otherwise(weight(more + 1) - weight(more) + F.when(old >= 0, weight(less - 1) - weight(less)).otherwise(0.0))
        return F.struct(F.transform(s["counts"], change).alias("counts"), total.alias("sum"), F.when(x["at"] >= width, F.least(s["least"], total)).otherwise(s["least"]).alias("least"))

    return F.aggregate(steps, zero, slide, lambda s: F.log2(F.lit(float(width))) - s["least"] / width)


def looks_random(candidate: Column) -> Column:
    allowed = reduce(Column.__or__, (candidate.rlike(p) for p in ALLOWED), candidate.rlike(JOINTS) & ~candidate.rlike(MIXED))
    needed = F.coalesce(*(F.when(candidate.rlike(r.chars), r.bits) for r in RULES))
    return F.when(needed.isNull() | allowed, False).otherwise(window_entropy(candidate) >= needed)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secret_spans``: (start, kind, stop) of every secret in ``text``, by start, then kind.

    start and stop count characters, stop is exclusive, kind is a position in KINDS. Matches of one kind never overlap;
    those of several kinds may. Null and empty texts have no spans; every row and every other column stays as it is.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumn("secret_spans", F.struct(*(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in KINDS.items())))
    keep = {
        "assign": lambda x: F.length(F.regexp_extract(x["match"], ASSIGN, 2)) >= MIN_ASSIGNED,
        "entropy": lambda x: looks_random(x["match"]),
    }
    found = []
    for i, (kind, pattern) in enumerate(KINDS.items()):
        spans = located(text, pattern, i, F.col("secret_spans")[kind])
        spans = F.filter(spans, keep[kind]) if kind in keep else spans
        plain = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["stop"].alias("stop")))
        found.append(F.coalesce(plain, F.array().cast(f"array<{SPAN}>")))
    return docs.withColumn("secret_spans", F.array_sort(F.concat(*found)))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every stretch that spans cover replaced by REPLACEMENT."""
    fresh = lambda at, x: x["start"] >= at
    piece = lambda at, x: F.when(fresh(at, x), F.concat(F.substring(text, at + 1, x["start"] - at), F.lit(REPLACEMENT))).otherwise("")
    last = F.array_max(F.transform(spans, lambda x: x["stop"]))
    pieces = collected(spans, F.lit(0), lambda at, x: F.greatest(at, x["stop"]), piece, "string")
    return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), F.substring(text, last + 1, F.length(text)))).otherwise(text)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars``, where there is one, counted anew; all rows stay."""
    columns, found = docs.columns, secret_spans(docs)
    out = found.withColumn("text", masked(F.col("text"), F.col("secret_spans")))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.when(F.size("secret_spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, by kind, with their places."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["stop"].cast("string"))), ",")
    found = secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secret_spans")
    count = lambda kind: F.size(F.filter("secret_spans", lambda x: x["kind"] == list(KINDS).index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("secret_spans", lambda x: x["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans"))
