import pytest

from casaflow.llm.exact_dedup import drop_exact_copies, exact_duplicates, exact_groups, grow_directory
from tests.llm.helpers import LOWER, documents, folder, sha256, texts


def brute(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    out = []
    for i, t in rows:
        text = (t or "").translate(LOWER)
        keep = max((x for x in groups[text] if x is not None), default=None)
        out.append((i, keep, len(groups[text]), i == keep, sha256(text)))
    return sorted(out, key=str)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table_matches_grouping_by_text(spark, name):
    got = exact_duplicates(spark, folder(name)).collect()
    assert sorted(map(tuple, got), key=str) == brute(texts(spark, name))


def test_nulls_empty_texts_and_case_rules(spark):
    rows = [(1, None), (2, ""), (3, "Éa B"), (4, "éa B"), (5, "ÉA b"), (None, "ÉA b"), (6, "x" * 200_000), (7, "X" * 200_000), (7, "X" * 200_000)]
    got = exact_groups(documents(spark, rows, extra=True)).collect()
    want = {(i, keep, n) for i, keep, n, _, _ in brute(rows)}
    assert {(r.doc_id, r.keep_id, r.copies) for r in got} == want


def test_one_row_stays_for_each_text(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (2, "b"), (None, "c"), (None, "c"), (4, None), (5, "")]
    kept = drop_exact_copies(documents(spark, rows, extra=True))
    assert all(tuple(r)[2:] == tuple(range(12)) for r in kept.collect())
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(2, "A"), (2, "b"), (5, ""), (None, "c")]


def test_empty_table(spark):
    assert exact_groups(documents(spark, [])).count() == 0


def test_directory_doubles_only_where_buckets_are_overfull():
    directory = grow_directory({0: 50, 1: 60, 4000: 5}, capacity=100)
    assert directory[0] != directory[1] and directory[2048] == directory[4095]
    assert directory == sorted(directory)
    assert set(grow_directory({}, capacity=1)) == {0}
