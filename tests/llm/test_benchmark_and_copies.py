from collections import defaultdict

from flowmart.llm import decontaminate, near_duplicates
from tests.llm.texts import SCHEMA, rows, words

PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_hits_equal_a_search_for_every_window(spark):
    given = rows()
    long = next(r[1] for r in given if len(words(r[1], PATTERN)) > 80)
    items = [(1, " ".join(long.split(" ")[5:40])), (2, "KARA mi"), (3, None), (4, "..."), (2, "KARA mi"),
             (None, "lora"), (7, "nowhere to be found " * 5)]
    found = decontaminate.find_passages(spark.createDataFrame(given, SCHEMA),
                                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(given)
    for row in found:
        own, hit, ids = words(row["text"], PATTERN), set(), set()
        for number, text in items:
            passage = words(text, PATTERN)
            n = min(13, len(passage))
            for i in range(len(passage) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at:at + n] == passage[i:i + n]:
                        hit.update(range(at, at + n))
                        ids.add(number)
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(ids - {None}))


def test_empty_benchmark_and_empty_documents(spark):
    docs, none = spark.createDataFrame(rows(), SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.clean_documents(docs, none).count() == docs.count()
    assert decontaminate.clean_documents(docs.limit(0), none).columns == docs.columns


def expected_classes(docs):
    parent = list(range(len(docs)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    def shingles(text):
        own = words(text)
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = [shingles(text) for _, text in docs]
    for i, (_, a) in enumerate(docs):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if (a or "") == (docs[j][1] or "") or both and both >= 0.8 * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    groups = defaultdict(list)
    for i, (number, _) in enumerate(docs):
        groups[root(i)].append(number)
    return {number: min(group) for group in groups.values() for number in group}


def test_classes_equal_a_comparison_of_all_pairs(spark):
    given = rows()
    docs = spark.createDataFrame(given, SCHEMA)
    expected = expected_classes([(r[0], r[1]) for r in given])
    found = near_duplicates.duplicate_classes(docs).collect()
    assert len(found) == len(given)
    assert {r["doc_id"]: r["class_id"] for r in found} == expected
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))
    assert near_duplicates.one_of_each(docs.limit(0)).count() == 0


def test_texts_that_repeat_a_passage_often_are_found(spark):
    """Each pair shares 96 of 120 distinct shingles, however often the second text repeats its line."""
    docs = []
    for i in range(0, 40, 2):
        text = " ".join(f"w{i}x{n}" for n in range(100))
        docs += [(i, text), (i + 1, text + ("\n" + " ".join(f"r{i}x{n}" for n in range(20))) * 500)]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(40)}
