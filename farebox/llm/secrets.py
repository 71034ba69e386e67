"""Find secrets in texts, linking the parts of credentials that stand apart.

Three patterns are sure enough to report alone: a value assigned to a secret's
name, a cloud access identifier and a long hexadecimal string.  Other parts
are weak alone: a login, a key-like string, an endpoint, and a shorter value
assigned to a secret's name.  An interval join of
a text's parts, each widened by its scope, reports a weak part only if its
complement lies in reach: a key or a short value needs an identifier, an identifier needs a
secret, and an endpoint needs both.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.words import pieces

#: Characters between two parts that may belong to one credential.
SCOPE_CHARS = 200
#: Kinds of spans in the order of the report; the first three stand alone.
KINDS = ("assign", "access", "hex", "login", "key", "endpoint", "value")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LOGIN = re.compile(r"""(?<![A-Za-z0-9])(?<!secret_)(?:user(?:name|_?id)?|login|client_?id|account|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.I | re.A)
_KEY = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/=_-]*[0-9])(?=[A-Za-z0-9+/=_-]*[A-Z])(?=[A-Za-z0-9+/=_-]*[a-z])[A-Za-z0-9+/=_-]{20,}", re.A)
_ENDPOINT = re.compile(r"""(?:\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|(?<![A-Za-z0-9])(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]+(?::[0-9]+)?)""", re.I | re.A)
_VALUE = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[^\s"'<>]+""", re.I | re.A)

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def sure_spans(text: str) -> list[Span]:
    """Spans that are reported alone, in order."""
    found: list[Span] = []
    small = text.lower()
    if any(name in small for name in _NAMES):
        found += ((m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12)
    found += ((m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18)
    found += ((m.start(), 2, m.end()) for m in _HEX.finditer(text))
    return sorted(found)


def _meeting(parts: list[Span], others: list[Span], reach: int = 0, meet: bool = True) -> list[Span]:
    """The interval join: those of ``parts`` that do, or don't, overlap one of ``others`` when widened by ``reach``.

    Of the others that start before a part's end, the one that ends last
    decides, so a running maximum of their ends answers for all of them.
    """
    others = sorted(others)
    starts, ends = [x[0] for x in others], [0, *accumulate((x[2] for x in others), max)]
    return [x for x in parts if (ends[bisect_left(starts, x[2] + reach)] > max(x[0] - reach, 0)) == meet]


def linked_spans(text: str, sure: list[Span]) -> list[Span]:
    """Weak parts that complement others of the same text."""
    find = lambda kind, pattern, taken=sure: _meeting([(m.start(), kind, m.end()) for m in pattern.finditer(text)], taken, meet=False)
    reached = lambda parts, others: _meeting(parts, others, SCOPE_CHARS + 1)  # one more, so that the scope's last character counts
    logins = find(3, _LOGIN)
    identifiers = logins + [x for x in sure if x[1] == 1]
    if not identifiers:
        return []
    keys = reached(find(4, _KEY), identifiers)
    values = reached(find(6, _VALUE, sure + logins + keys), identifiers)
    secrets = keys + values + [x for x in sure if x[1] != 1]
    logins = reached(logins, secrets)
    endpoints = reached(reached(find(5, _ENDPOINT), identifiers), secrets)
    return logins + keys + endpoints + values


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        base, spans, counts = [], [], ([], [], [])
        for text in batch.column("text").to_pylist():
            sure = sure_spans(text or "")
            base.append(_written(sure))
            spans.append(_written(sorted(sure + linked_spans(text or "", sure))))
            for kind, n in enumerate(counts):
                n.append(sum(x[1] == kind for x in sure))
        columns = [batch.column("doc_id"), *(pa.array(n, pa.int64()) for n in counts)]
        columns += [pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base]), pa.array(spans, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every text of ``docs`` (doc_id, text), one row a document.

    ``spans`` lists kind:start:end in code points, end exclusive, by start and
    then in the order of ``KINDS``; ``base_sha256`` is the SHA-256 of the same
    list of the sure kinds only, which n_assign, n_access and n_hex count.  A
    null text is empty: no spans.  Repeated rows are reported each.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def find_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of every document of the corpus."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
