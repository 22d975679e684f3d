"""Small texts made up for the tests of the text operators, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented prose with copies, near copies, a shared passage, long, empty and null texts."""
    rnd = random.Random(7)
    words = ["".join(rnd.choices("abcdeinorst", k=rnd.randint(2, 8))) for _ in range(900)]

    def prose(n: int) -> str:
        return " ".join(rnd.choices(words, k=n))

    base, passage = prose(300), prose(60)
    near = base.split()
    near[150] = "changed"
    texts = [base, base, " ".join(near), prose(40) + " " + passage + "\n" + prose(40), passage + " " + prose(70),
             prose(50) + "\t" + passage, None, "", "  \n ", "one", "one", "Éa ß\x1cx 漢字 words", prose(4000),
             "same " * 80, prose(34), prose(35), *[prose(rnd.randint(20, 120)) for _ in range(20)]]
    return [*enumerate(texts), (None, base), (3, texts[3]), (None, None)]


def documents(spark, rows=None):
    rows = made_up_texts() if rows is None else rows
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in rows], SCHEMA)
