"""Built documents that the tests of the corpus operators share."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}{c}" for a in ("th", "on", "er", "sh") for b in ("ea", "ing", "io") for c in ("", "n", "s", "ly")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Invented documents: copies, near copies, repeated rows, missing values, one long text, no white space."""
    rows = [(i, prose(i, 40 + i), "en", f"src{i % 3}", i) for i in range(30)]
    near = prose(99, 900)
    rows += [(100 + i, near + f" {w}", "en", "src0", None) for i, w in enumerate(WORDS[:12])]
    rows += [(200 + i, prose(5, 45), None, None, None) for i in range(6)]
    rows += [(300, None, None, None, None), (301, "", "en", "src1", 0), (302, " \n\t ", "en", "src1", 4), (303, "one", "en", "src1", 3)]
    rows += [(None, "no id", "en", "src1", 5), (None, None, None, None, None), (7, prose(7, 47), "en", "src1", 7)]
    rows += [(400, prose(400, 30_000), "de", "src2", 1), (401, "x" * 30_000, "de", "src2", 1), (402, "é中 é\x1c!  a　b", "fr", "src2", 1)]
    return rows


def by_row(df):
    return sorted(map(tuple, df.collect()), key=repr)
