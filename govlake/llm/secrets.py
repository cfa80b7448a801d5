"""Credentials in texts: known forms, and tokens that look like labelled ones.

Known forms are found by pattern. Their values are labelled examples of what
credentials look like; from a bounded sample of them a probabilistic automaton is
inferred for each kind. All other long tokens are then scored by how well they fit.
Each text is read once: what the patterns find is stored and used from there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govlake.llm.automata import Automaton, symbols
from govlake.llm.tables import Workspace

KINDS = ("assign", "access", "hex")
ORDER = {kind: k for k, kind in enumerate((*KINDS, "format"))}
#: Most labelled values of a kind that its automaton is inferred from, and fewest.
EXAMPLES, FEWEST = 1000, 20
TOKEN_CHARS = 20

_ASSIGN = re.compile(r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % TOKEN_CHARS)
_HINTS = ("passw", "secret", "token", "api")

_SPAN = "struct<start:long,kind:string,end:long,value:string>"


def known_spans(text: str) -> tuple[list[tuple], list[tuple]]:
    """(start, kind, end, value) of credentials in known forms, and of other long tokens with a digit."""
    found, tokens = [], []
    lower = text.lower()
    if any(hint in lower for hint in _HINTS):
        found += [(m.start(), "assign", m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    # The other forms lie within long tokens, which few texts have.
    for token in _TOKEN.finditer(text):
        at, own = token.start(), token[0]
        found += [(at + m.start(), "access", at + m.end(), m[0]) for m in _ACCESS.finditer(own) if len(m[0]) >= 20]
        found += [(at + m.start(), "hex", at + m.end(), m[0]) for m in _HEX.finditer(own)]
        if any("0" <= c <= "9" for c in own):
            tokens.append((at, "format", token.end(), own))
    if tokens:
        tokens = [t for t in tokens if not any(s[0] < t[2] and t[0] < s[2] for s in found)]
    return sorted(found, key=lambda s: (s[0], ORDER[s[1]])), tokens


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("value", pa.string())]))
    for batch in batches:
        rows = [known_spans(x.as_py() or "") for x in batch.column("text")]
        columns = [pa.array([[dict(zip(("start", "kind", "end", "value"), s)) for s in r[k]] for r in rows], fields) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "spans", "tokens"])


def _with_fitting(automata: list[Automaton]):
    """Add those tokens that are typical strings of an automaton to the spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                sorted(spans + [t for t in tokens if any(a.typical(symbols(t["value"])) for a in automata)], key=lambda s: (s["start"], ORDER[s["kind"]]))
                for spans, tokens in zip(batch.column("spans").to_pylist(), batch.column("tokens").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, batch.schema.field("spans").type)], ["id", "spans"])

    return run


def find_secrets(documents: DataFrame, examples: int = EXAMPLES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``id_column`` and spans, one row for each row of ``documents``.

    ``spans`` is an array of (start, kind, end, value), ordered by start and then by
    kind. Kinds assign, access and hex are known forms; ``format`` marks tokens of at
    least ``TOKEN_CHARS`` characters that fit an automaton of a kind with at least
    ``FEWEST`` different labelled values. Positions count code points. Null and empty
    texts have no spans. Other columns are not read.
    """
    work = Workspace(documents.sparkSession, "secrets")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    scanned = work.keep(texts.mapInArrow(_scan, f"id {id_type}, spans array<{_SPAN}>, tokens array<{_SPAN}>"), "scanned")
    labelled = scanned.select(F.explode("spans").alias("s")).select("s.kind", "s.value").distinct()
    automata = []
    for kind in KINDS:
        sample = labelled.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(examples).collect()
        if len(sample) >= FEWEST:
            automata.append(Automaton([symbols(r["value"]) for r in sample]))
    return scanned.mapInArrow(_with_fitting(automata), f"id {id_type}, spans array<{_SPAN}>").withColumnRenamed("id", id_column)
