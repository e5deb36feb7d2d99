"""Finding secrets in text: known forms, and strings that pass tests for randomness.

Known forms are assignments to password-like names, access key ids and long hexadecimal strings. Beyond them, every long
string with letters and digits is read in the narrowest encoding that fits it and tested for uniform use of the
alphabet, for runs and for serial correlation. The combined p-value is about uniform for random strings and near 0 for
ordinary ones (paths, identifiers). A string is reported if at most ``FALSE_SHARE`` of ordinary strings of its length have
such a p-value. Where the corpus has many random strings of an encoding and length, its own counts of p-values take the
place of that level: they show from which p-value on at most ``FALSE_SHARE`` of the strings reported are ordinary.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.text import slices
from tessera.session import work_path
from tessera.sources.tables import read_table, write_table

KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.05
#: Shorter strings don't tell random from ordinary.
LEAST_LENGTH = 20
#: P-values are counted between these.
LEVELS = (0.0, 0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.4, 0.5)

_ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

#: Encodings from the narrowest alphabet to the widest, each in order of value.
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "0123456789abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")
#: Lengths from which strings are judged apart.
LENGTHS = (20, 28, 40, 64)
#: For each of these lengths, the p-value that at most FALSE_SHARE of ordinary strings reach, measured on 4,100 names and
#: paths in program code. About 1 % of random strings stay below it; of those under 28 characters 24 %, as names that
#: short often look random.
OWN_LEVELS = (0.3, 0.002, 0.001, 0.001)
#: Strings with p-values in the upper half from which their number tells how many are random.
ENOUGH = 20


def _bytes_of(signs: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(signs.encode())] = True
    return table


_HEX, _UPPER = _bytes_of(ALPHABETS[0]), _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
_CODED, _DIGIT = _bytes_of(ALPHABETS[4] + "-_="), _bytes_of("0123456789")


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(string: str) -> tuple[int, float] | None:
    """Number of the encoding that a string fits, and its p-value under randomness; None if it fits none."""
    body = string.rstrip("=")
    kind = next((k for k, a in enumerate(ALPHABETS) if set(body) <= set(a)), None)
    if kind is None or len(body) < LEAST_LENGTH:
        return None
    n, k = len(body), len(ALPHABETS[kind])
    x = np.array([ALPHABETS[kind].index(c) for c in body], float)
    chi = (np.bincount(x.astype(int), minlength=k) ** 2).sum() * k / n - n
    uniform = _normal_tail((chi - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n))
    high = x >= k / 2
    a, b = int(high.sum()), int(n - high.sum())
    runs = 1 + np.count_nonzero(high[1:] != high[:-1])
    mean = 2 * a * b / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    in_runs = 2 * _normal_tail(max(abs(runs - mean) - 0.5, 0) / spread) if a and b else 1e-9
    d = x - (k - 1) / 2
    serial = 2 * _normal_tail(abs((d[1:] * d[:-1]).sum()) / ((k * k - 1) / 12 * math.sqrt(n - 1)))
    # Fisher's combination of three p-values: chi-squared with six degrees of freedom.
    h = -sum(math.log(max(p, 1e-300)) for p in (uniform, in_runs, serial))
    return kind, math.exp(-h) * (1 + h + h * h / 2)


def find_spans(batch: pa.RecordBatch) -> tuple[list[list[tuple]], list[list[tuple]]]:
    """For each text: spans of known forms (kind, start, end), and tested strings (group, p, start, end)."""
    texts = tx.read_texts(batch["text"])
    data, starts = texts
    known: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
    tested: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # code points before each byte

    def long_runs(inside: np.ndarray, least: int) -> Iterator[tuple[int, int, int, str]]:
        """Document, start and end in code points, and string; these runs are ASCII."""
        runs = tx.runs(inside[data], starts)
        for i in np.flatnonzero(runs.end - runs.start >= least):
            a, b, d = int(runs.start[i]), int(runs.end[i]), int(runs.doc[i])
            first = int(points[a] - points[starts[d]])
            yield d, first, first + b - a, data[a:b].tobytes().decode()

    signs = np.flatnonzero((data == ord("=")) | (data == ord(":")))
    for d in np.unique(np.searchsorted(starts, signs, "right") - 1).tolist():
        known[d] += [(0, *m.span()) for m in _ASSIGN.finditer(batch["text"][d].as_py()) if len(m[2]) >= 6]
    for d, a, b, s in long_runs(_UPPER, 20):
        if 0 <= (at := s.find("AKIA")) <= len(s) - 20:
            known[d].append((1, a + at, b))
    for d, a, b, _ in long_runs(_HEX, 24):
        known[d].append((2, a, b))
    for spans in known:
        spans.sort(key=lambda x: (x[1], x[0]))
    for d, a, b, s in long_runs(_CODED, LEAST_LENGTH):
        if any(c.isdigit() for c in s) and any(c.isalpha() for c in s) and not any(x < b and a < y for _, x, y in known[d]):
            if found := randomness(s):
                tested[d].append((found[0] * len(LENGTHS) + sum(b - a >= n for n in LENGTHS) - 1, found[1], a, b))
    return known, tested


def least_values(counts: dict[int, np.ndarray]) -> dict[int, float]:
    """For each group, the p-value from which strings count as random.

    Random strings spread evenly, and hardly any ordinary ones lie in the upper half; so in a group with enough strings
    there, twice the upper half estimates how many are random, and the level is the lowest one above which at most
    ``FALSE_SHARE`` of the strings can't be explained by them. Other groups have the level for their length.
    """
    least = {}
    for group, n in counts.items():
        least[group], random = OWN_LEVELS[group % len(LENGTHS)], 2 * n[-1]
        if n[-1] >= ENOUGH:
            above = np.cumsum(n[::-1])[::-1]
            ordinary = above - random * (1 - np.array(LEVELS)) - 2 * math.sqrt(random)  # less the error of the estimate
            least[group] = LEVELS[int(np.argmax(ordinary <= FALSE_SHARE * above))]
    return least


def scan(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, base (spans of known forms) and spans (all), as arrays of (start, kind, end) in code points.

    ``kind`` is a position in KINDS. A null text has no spans. What the texts hold is stored in ``folder``, a new
    folder that all executors reach, before the levels for random strings are set from all documents.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())])
        test = pa.struct([("group", pa.int64()), ("p", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in slices(batches):
            known, tested = find_spans(batch)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "base": pa.array([[{"start": a, "kind": k, "end": b} for k, a, b in x] for x in known], pa.list_(span)),
                "tested": pa.array([[dict(zip(("group", "p", "start", "end"), y)) for y in x] for x in tested], pa.list_(test))})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        find, "doc_id long, base array<struct<start: long, kind: long, end: long>>, "
              "tested array<struct<group: long, p: double, start: long, end: long>>")
    found = write_table(rows, f"{folder}/found")
    level = sum((F.col("t.p") >= x).cast("int") for x in LEVELS[1:])
    bins = found.select(F.explode("tested").alias("t")).groupBy("t.group", level.alias("level")).count().collect()  # encodings x lengths x levels at most
    counts: dict[int, np.ndarray] = {}
    for group, k, n in bins:
        counts.setdefault(group, np.zeros(len(LEVELS)))[k] = n
    levels = F.create_map(*[F.lit(x) for pair in least_values(counts).items() for x in pair]) if bins else None
    chosen = F.lit(None) if levels is None else F.transform(
        F.filter("tested", lambda t: F.coalesce(t.p >= F.try_element_at(levels, t.group.cast("int")), F.lit(False))),
        lambda t: F.struct(t.start.alias("start"), F.lit(KINDS.index("random")).cast("long").alias("kind"), t.end.alias("end")))
    spans = F.col("base") if levels is None else F.array_sort(F.concat("base", chosen))
    return found.select("doc_id", "base", spans.alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    def listed(spans: str):
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind.cast("int")), s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    found = scan(read_table(spark, root, "documents"), work_path(spark, "secret_scan"))
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
