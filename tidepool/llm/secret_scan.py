"""Secrets in texts: known patterns, and strings that a primed compressor finds incompressible.

A candidate near a word such as "credential" is compressed after its surroundings, with a
dictionary of common identifiers.  Names, paths and prose resemble what stands around them and add
few bytes; random keys add nearly their own length.  Other copies of the candidate don't count as
surroundings, since a key that stands twice is no less secret.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tidepool.llm.common import map_texts, table

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED = ("passw", "secret", "token", "api")
SENSITIVE = ("auth", "bearer", "credential", "passphrase", "passw", "private", "secret", "signature", "token", "_key", "api")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
AROUND = 200
NEAR = 60
# Bytes that a candidate adds, as a share of its length.
NOVELTY = 0.65
IDENTIFIERS = (
    "access account address api application array auth authorization base64 bearer bool buffer byte callback certificate "
    "char class client com config connection const content context cookie credential data database date default delete "
    "description digest document email encoding endpoint environment error event export false file filter format function "
    "get github handler hash header host html http https id image import index input integer interface item json key label "
    "length link list localhost login long manager message method module name node null number object option order org "
    "output package page parameter parser passphrase password path port private property protocol public query request "
    "response result return secret select server service session signature source sql ssh static status string style "
    "system table target test text time title token true type update url user username utils value version view www xml"
)

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the known patterns, leftmost and without overlap for each kind."""
    found, low = [], text.lower()
    if any(x in low for x in ASSIGNED):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def novelty(packer: zstandard.ZstdCompressor, around: str, candidate: str) -> float:
    """Bytes that ``candidate`` adds to its compressed surroundings, as a share of its length."""
    context = around.encode()
    return (len(packer.compress(context + candidate.encode())) - len(packer.compress(context))) / len(candidate)


def without_copies(text: str, candidate: str) -> str:
    """``text`` with blanks in place of ``candidate`` and of its value, if it has the form name=value."""
    for copy in (candidate, candidate.strip("=").rpartition("=")[2]):
        if CANDIDATE.fullmatch(copy):
            text = text.replace(copy, " " * len(copy))
    return text


def surroundings(text: str, start: int, end: int) -> str:
    """AROUND characters on both sides of a candidate, without its copies, also those only partly within."""
    candidate, reach = text[start:end], AROUND + end - start
    before = without_copies(text[max(0, start - reach):start], candidate)
    after = without_copies(text[end:end + reach], candidate)
    return before[-AROUND:] + after[:AROUND]


def novel_spans(packer: zstandard.ZstdCompressor, text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Incompressible strings close to a sensitive word on either side, apart from ``known`` spans."""
    low = text.lower()
    if not any(x in low for x in SENSITIVE):
        return []
    found = []
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        near = f"{text[max(0, start - NEAR):start]} {text[end:end + NEAR]}".lower()
        if any(x in near for x in SENSITIVE) and all(end <= a or start >= b for a, b, _ in known):
            if novelty(packer, surroundings(text, start, end), m[0]) >= NOVELTY:
                found.append((start, end, "novel"))
    return found


def secret_scanner() -> Callable[[str], list[tuple[int, int, str]]]:
    """A function that lists start, end and kind of each secret in a text, by start, then by KINDS."""
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False)

    def scan(text: str) -> list[tuple[int, int, str]]:
        known = pattern_spans(text)
        return sorted(known + novel_spans(packer, text, known), key=lambda x: (x[0], KINDS.index(x[2])))

    return scan


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``spans`` of the secrets in each whole text: kind, start and end in code points.

    Spans are ordered by start, then by kind as in KINDS; null and empty texts have none.
    """
    def start():
        scan = secret_scanner()
        return lambda text: ([{"kind": kind, "start": a, "end": b} for a, b, kind in scan(text)],)

    return map_texts(docs, start, [StructField("spans", SPANS)], id_col, text_col)


def masked(text: str, spans: list[tuple[int, int, str]], mask: str) -> str:
    """``text`` with ``mask`` in place of each span; overlapping spans are replaced together."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += text[at:start], mask
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in its text replaced by ``mask``; other rows and columns stay as they are.

    A column ``n_chars`` is brought up to date.
    """
    def start():
        scan = secret_scanner()

        def hide(text: str) -> tuple[str | None]:
            spans = scan(text)
            return (masked(text, spans, mask) if spans else None,)

        return hide

    keyed = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    found = map_texts(keyed, start, [StructField("masked", StringType())], "row", "text")
    changed = {text_col: F.coalesce("masked", F.col(f"row.`{text_col}`"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length("masked").cast(docs.schema["n_chars"].dataType), F.col("row.n_chars"))
    return found.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known patterns' spans, and all spans."""
    found = find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda x: x["kind"] != "novel")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
