"""Allow or block pages by their URL: explicit host rules first, wildcard patterns for the rest.

All patterns run at once as one bit-parallel automaton.  Each pattern owns a range of bits,
one per state; a character shifts the states of all patterns by one bit and keeps those whose
pattern expects it, while states followed by ``*`` also stay.  The masks span as many 64-bit
words as the patterns need, and numpy advances all URLs of a batch together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from quarterhour.llm.tokens import pieces
from quarterhour.tables import read_table

#: Verdict, host and path prefix; a rule holds for the host and all its subdomains.
HOST_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

#: Globs over the canonical URL (host, path and query in lower case) of pages not worth reading.
BLOCKED_GLOBS = (
    "*casino*", "*poker*", "*-bets.*", "*betting*", "*pills*", "*pharma*-*sale*", "*viagra*",
    "*adult*", "*porn*", "*xxx*", "ads.*", "ads-*", "*.ads-*", "*.ads.*", "*doubleclick*",
    "*spam*", "*/login*", "*/cart?*", "*/checkout*",
)

_HOST = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class GlobSet:
    """Masks of many globs; ``*`` stands for any run of characters, ``?`` for one byte."""

    def __init__(self, globs: Sequence[str]):
        bits = sum(len(g.encode().replace(b"*", b"")) + 1 for g in globs)
        expects = np.zeros((256, bits), dtype=bool)
        stays, starts, ends = (np.zeros(bits, dtype=bool) for _ in range(3))
        bit = 0
        for glob in globs:
            starts[bit] = True
            for char in glob.encode():
                if char == ord("*"):
                    stays[bit] = True
                    continue
                bit += 1
                expects[slice(None) if char == ord("?") else char, bit] = True
            ends[bit] = True
            bit += 1
        self.expects, self.stays, self.starts, self.ends = map(self._words, (expects, stays, starts, ends))

    @staticmethod
    def _words(flags: np.ndarray) -> np.ndarray:
        """Flags as 64-bit words, lowest bit first."""
        packed = np.packbits(flags, axis=-1, bitorder="little")
        pad = -packed.shape[-1] % 8
        packed = np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, pad)])
        return np.ascontiguousarray(packed).view("<u8")

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Whether any glob matches each whole text; a null text counts as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        sizes = np.diff(at)
        order = np.argsort(-sizes, kind="stable")
        first, sizes = at[:-1][order], sizes[order]
        state = np.tile(self.starts, (len(texts), 1))
        live = len(texts)
        for i in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-sizes[:live], -i, side="left"))
            now = state[:live]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (shifted & self.expects[raw[first[:live] + i]]) | (now & self.stays)
        found = np.empty(len(texts), dtype=bool)
        found[order] = (state & self.ends).any(axis=1)
        return found


def matches_any(text: Column, globs: Sequence[str]) -> Column:
    """Whether any of ``globs`` matches the whole text."""
    patterns = GlobSet(globs)

    def found(texts: pa.Array) -> pa.Array:
        parts = [patterns.matches(p) for p in pieces(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0, bool), pa.bool_())

    return F.arrow_udf(found, BooleanType())(text)


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = HOST_RULES,
               globs: Sequence[str] = BLOCKED_GLOBS) -> DataFrame:
    """``pages`` with columns ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  Where none fits, a URL is blocked if any glob matches
    its canonical form, and allowed otherwise; so a null URL, or one without ``://``, whose
    host and path are empty, is allowed.  Columns already named like the new ones are replaced.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    out = (pages.withColumn("_query", F.regexp_extract(address, _HOST, 3))
           .withColumn("_host", F.translate(F.regexp_extract(address, _HOST, 1), _UPPER, _LOWER))
           .withColumn("_path", F.regexp_extract(address, _HOST, 2)))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("_host") == host) | F.col("_host").endswith(f".{host}")) & F.col("_path").startswith(path)
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    canonical = F.lower(F.concat("_host", "_path", "_query"))
    globbed = F.when(matches_any(canonical, globs), "block").otherwise("allow")
    return (out.withColumn("host", F.col("_host")).withColumn("path", F.col("_path")).withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(verdict, globbed)).drop("_host", "_path", "_query"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).drop("url")
