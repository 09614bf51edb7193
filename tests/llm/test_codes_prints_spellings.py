import random

import numpy as np

from flowmart.llm import fingerprints, spelling, vector_codes
from pyspark.sql import functions as F
from tests.llm.texts import SCHEMA, rows, words

VECTORS = "vec_id long, embedding array<float>, label string, CODE string, row int"


def vectors(count: int, size: int = 8):
    """Made-up vectors around a few centres, with repeated and odd ones."""
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 0.3, (6, size))
    found = [(i, (centres[i % 6] + draw.normal(0, 0.1, size)).astype(np.float32).tolist(), f"l{i % 4}" if i % 5 else None,
              "clash", i) for i in range(count)]
    found += [(count, None, "l1", "x", 0), (count + 1, [None] + [0.5] * (size - 1), None, None, None),
              (count + 2, [float("nan")] * size, "l2", "x", 1), (count + 3, [float("inf")] * size, "l2", "x", 1),
              (count + 4, [0.5] * 3, "l2", "x", 1), (count + 5, [], "l2", "x", 1), (count + 6, [3e38] * size, "l9", "x", 1)]
    return found + [(count + 7 + i, found[7][1], "l3", None, None) for i in range(20)]


def expected_codes(given, size):
    """Codes and errors by comparing every part with every entry."""
    kept = sorted((r for r in given if r[1] and len(r[1]) == size and all(x is not None and np.isfinite(x) for x in r[1])),
                  key=lambda r: r[0])
    numbers = vector_codes.whole_numbers(np.array([r[1] for r in kept]))
    codes, errors = [""] * len(kept), [0] * len(kept)
    for k in range(4):
        parts = numbers[:, k * size // 4:(k + 1) * size // 4].astype(object)
        book = [list(p) for p in parts[:256]]
        for turn in range(5):
            far = [[sum((a - b) ** 2 for a, b in zip(p, e)) for e in book] for p in parts]
            best = [row.index(min(row)) for row in far]
            for e in range(len(book) if turn < 4 else 0):
                own = [p for p, b in zip(parts, best) if b == e]
                book[e] = [sum(column) // len(own) for column in zip(*own)] if own else book[e]
        codes = [c + f"{b:02x}" for c, b in zip(codes, best)]
        errors = [x + row[b] for x, row, b in zip(errors, far, best)]
    return {r[0]: (c, e) for r, c, e in zip(kept, codes, errors)}


def test_codes_equal_a_comparison_with_all_entries(spark):
    for count in (290, 9):
        given = vectors(count)
        encoded, _ = vector_codes.encode_vectors(spark.createDataFrame(given, VECTORS))
        assert encoded.columns == ["vec_id", "embedding", "label", "row", "code", "error"]
        found = {r["vec_id"]: (r["code"], r["error"]) for r in encoded.collect()}
        assert found == expected_codes(given, 8) | {count + 4: (None, None), count + 5: (None, None)}


def test_label_errors_beyond_the_frequent_labels(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "FREQUENT_LABELS", 2)
    given = [(i, label, error) for i, (label, error) in enumerate(
        [("a", 1), ("a", 2), ("a", 4), (None, 8), (None, 16), ("", 32), ("b", None), ("c", 64)])]
    found = vector_codes.with_label_errors(spark.createDataFrame(given, "id int, label string, error long")).collect()
    assert sorted((r["id"], r["label_error"]) for r in found) == [
        (0, 7), (1, 7), (2, 7), (3, 24), (4, 24), (5, 32), (6, None), (7, 64)]


def test_no_vectors_at_all(spark):
    encoded, books = vector_codes.encode_vectors(spark.createDataFrame(vectors(3), VECTORS).limit(0))
    assert encoded.count() == 0 and books.size == 0


def similarity(a, b):
    def shingles(text):
        own = words(text)
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    one, other = shingles(a), shingles(b)
    return len(one & other) / len(one | other) if one | other else 1.0


def test_likeness_estimates_similarity(spark):
    draw = random.Random(2)
    own = [f"w{i}" for i in range(400)]
    pairs = [(" ".join(own), " ".join(own[:n] + [f"x{draw.random()}" for _ in range(400 - n)])) for n in range(0, 401, 8)]
    pairs += [("", None), (" \n", ""), ("", "a"), ("A b", "a B")]
    prints = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprints.fingerprint(F.col("a")).alias("x"), fingerprints.fingerprint(F.col("b")).alias("y"))
    found = prints.withColumn("likeness", fingerprints.likeness(F.col("x"), F.col("y"))).collect()
    off = [r["likeness"] - similarity(r["a"], r["b"]) for r in found]
    assert max(map(abs, off)) < 0.18 and abs(sum(off) / len(off)) < 0.04
    assert [r["likeness"] for r in found[-4:]] == [1, 1, 0, 1]


def test_search_equals_a_comparison_with_all_texts(spark):
    given = rows()
    docs = spark.createDataFrame(given, SCHEMA)
    queries = docs.where("doc_id % 2 = 0")
    first = {}
    for r in sorted(given, key=lambda r: r[0]):
        first.setdefault(r[1] or "", r[0])
    expected = sorted((q[0], number) for q in given if q[0] % 2 == 0 for text, number in first.items()
                      if similarity(q[1], text) >= 0.8)
    found = fingerprints.similar_texts(queries, docs).collect()
    assert sorted((r["query_id"], r["id"]) for r in found) == expected
    assert fingerprints.similar_texts(queries.limit(0), docs).count() == 0


def one_edit_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(4)
    known = ["".join(draw.choice("abé") for _ in range(draw.choice([4, 5, 5, 6, 6, 7, 11]))) for _ in range(300)]
    known += ["aaaaa", "aaaaaa", "aaaaaaa", "éa" * 40, "éa" * 39 + "a", "ea" + "éa" * 39]
    counts = {w: draw.choice([2, 3, 3, 5, 6, 12, 13, 25, 50, 100]) for w in known}
    given = [(w, "clash") for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 5
    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    form = {w: min(found, key=lambda v: (-n[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert sum(root(w) != v for w, v in form.items()) > 3
    found = spelling.spelling_variants(spark.createDataFrame(given, "word string, N string"))
    assert {tuple(r) for r in found.collect()} == expected


def test_words_of_texts(spark):
    given = [("Über-ÜBER naïve×x don't", 1), (None, 1), ("", 2), ("1 2", 3)]
    docs = spark.createDataFrame(given, "text string, word int")
    found = [r[0] for r in docs.select(spelling.words_of(F.col("text"))).collect()]
    assert found == [["Über", "Über", "naïve×x", "don", "t"], None, [], []]
    assert spelling.document_variants(docs).count() == 0
