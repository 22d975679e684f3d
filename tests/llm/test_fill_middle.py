"""Fill-in-the-middle texts against a plain version and round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from quarterhour.llm import fill_middle
from tests.llm.rows import documents, made_up_texts

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [(200, "a <P> b"), (201, "<<S>"), (202, " \n"), (203, "x"), (204, "  lead trail \x0b"), (205, "é\x1c漢   z"),
       *[(i, f"<{i}> <") for i in range(300, 330)]]


def plain_version(key, text):
    text = text or ""
    h = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    spm = h4 % 100 < 80
    return n, "spm" if spm else "psm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}"


def test_middles_equal_a_plain_version_and_can_be_restored(spark):
    rows = [*made_up_texts(), *ODD]
    moved = fill_middle.move_middles(documents(spark, rows).withColumn("fim", F.lit("x"))).withColumn(
        "back", fill_middle.restore(F.col("fim.output"), F.col("fim.form")))
    got = moved.select("doc_id", "text", "fim.*", "back").collect()
    assert Counter(tuple(r)[:-1] for r in got) == Counter((i, t, *plain_version(i, t)) for i, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"} and all(r.back == (r.text or "") for r in got)


def test_long_texts_are_matched_in_stretches(monkeypatch):
    monkeypatch.setattr(fill_middle, "STRETCH", 7)
    for _, text in [*made_up_texts(), *ODD]:
        assert fill_middle.unit_ends(text or "").tolist() == [m.end() for m in UNIT.finditer(text or "")]


def test_no_documents(spark):
    assert fill_middle.move_middles(documents(spark, [])).count() == 0
