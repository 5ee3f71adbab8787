import pytest

from casaflow.llm.line_dedup import apply_bitmaps, keep_bitmaps, repeated_lines
from tests.llm.helpers import LOWER, documents, folder, sha256, texts


def brute(rows, min_chars=20, min_docs=3):
    docs = sorted({(i, t or "") for i, t in rows}, key=lambda x: (-1 if x[0] is None else x[0], x[1]))
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = {}
    for i, t in docs:
        for k in {key(x) for x in t.split("\n")}:
            if len(k) >= min_chars:
                holders.setdefault(k, []).append(-1 if i is None else i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        mine = -1 if i is None else i
        kept = [x for x in lines if len(holders.get(key(x), [])) < min_docs or max(holders[key(x)]) == mine]
        out.append((i, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    return sorted(out, key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table_matches_brute_force(spark, name):
    got = repeated_lines(spark, folder(name)).collect()
    assert sorted(map(tuple, got), key=str) == brute(texts(spark, name))


def test_odd_lines(spark):
    line = "This line repeats everywhere"
    rows = [
        (1, f"{line}\nown\n  {line.upper()}\t\n"), (2, f"\n{line}\n\n{line}"), (3, line), (None, line), (5, None),
        (6, ""), (3, line), (7, "short\nshort"), (8, "short"), (9, "short"), (2, "another text under the same id"),
    ]
    docs = documents(spark, rows, extra=True)
    got = apply_bitmaps(docs, keep_bitmaps(docs)).collect()
    found = [(r.doc_id, r.n_lines, r.n_dropped, sha256(r.text or "")) for r in got]
    assert sorted(found, key=str) == brute(rows)
    assert len(got[0]) == 16


def test_empty_table(spark):
    assert keep_bitmaps(documents(spark, [])).count() == 0
