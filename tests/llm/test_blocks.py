"""Repeated word windows against a plain count of all windows. All texts are made up."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from refsync.llm import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeéß漢") for _ in range(pick.randint(1, 7))) for _ in range(n))


def plain(texts):
    """Words, removed words and kept text of every text, by counting all windows."""
    words = [WORD.findall(t or "") for t in texts]
    windows = lambda w: [tuple(w[i:i + 35]) for i in range(len(w) - 34)]
    count = Counter(x for w in words for x in windows(w))
    out = []
    for w in words:
        gone = {j for i, x in enumerate(windows(w)) if count[x] > 1 for j in range(i, i + 35)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def texts():
    pick, shared = random.Random(5), [prose(100 + i, 34 + i) for i in range(12)]
    made = [None, "", " \n\t\x0b", "one", prose(1, 34), prose(1, 35), prose(2, 40), prose(2, 40).replace(" ", "\n\t"), prose(2, 40).replace(" ", "\xa0")]
    made += [prose(3, 50) + " x " + prose(3, 50), "w " * 90, "y" * 5000 + " " + prose(4, 3000), prose(4, 3000) + " z", prose(6, 36).upper(), prose(6, 36)]
    for i in range(60):  # passages around the length of a window, at every offset
        made.append(" ".join([prose(1000 + i, pick.randint(0, 40)), pick.choice(shared), prose(2000 + i, pick.randint(0, 9)), pick.choice(shared)]))
    return made


@pytest.mark.parametrize("bucket", [1 << 20, 50])
def test_removed_words_match_a_count_of_all_windows(spark, bucket, monkeypatch):
    monkeypatch.setattr(blocks, "BUCKET_WORDS", bucket)
    rows = [(i if i % 7 else None, t, i, "clash", 1.5) for i, t in enumerate(texts())]
    rows.append(rows[-1])  # a repeated row is a document of its own
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, kept string, k double").repartition(3)
    got = Counter((r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["kept"]) for r in blocks.cut_repeated_windows(docs).collect())
    assert got == Counter((r[0], *p) for r, p in zip(rows, plain([r[1] for r in rows])))
    assert blocks.cut_repeated_windows(docs.limit(0)).count() == 0


def test_words_of_texts_are_hashed_alike_in_any_stretch(monkeypatch):
    made = [t or "" for t in texts()]
    monkeypatch.setattr(blocks, "STRETCH", 1 << 18)
    whole, first = blocks.word_hashes(pa.array(made))
    assert (first[1:] - first[:-1]).tolist() == [len(WORD.findall(t)) for t in made]
    names = {}
    for h, w in zip(whole.tolist(), (w for t in made for w in WORD.findall(t))):
        assert names.setdefault(w, h) == h
    assert len(set(names.values())) == len(names)
    monkeypatch.setattr(blocks, "STRETCH", 64)
    parts, again = blocks.word_hashes(pa.array(["left out", *made]).slice(1))
    assert (parts == whole).all() and (again == first).all()
