from collections import Counter

from flowmart.llm import line_windows, quality_rules
from tests.llm.texts import SCHEMA, rows, words

SPACE = " \t\n\x0b\f\r"


def expected_counts(text):
    found = __import__("re").findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = list(zip(found, found[1:], found[2:]))
    often = Counter(runs)
    covered = {i + n for i, run in enumerate(runs) if often[run] > 1 for n in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_count(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    judged = quality_rules.judge(docs).select(
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "kept", "ROW").collect()
    assert len(judged) == len(rows())
    assert all(tuple(r)[1:6] == expected_counts(r["text"]) for r in judged)
    assert not any(r["kept"] for r in judged if not words(r["text"]))


def test_filter_keeps_what_the_verdict_keeps(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    good = quality_rules.good_documents(docs)
    assert good.columns == docs.columns
    assert sorted(r[0] for r in good.collect()) == sorted(
        r["doc_id"] for r in quality_rules.judge(docs).where("kept").collect())
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_long_texts_and_other_languages_can_pass(spark):
    # Made-up words that stand for prose of a language without a list of stop words.
    prose = " ".join(f"слово{i} и дело{i}" for i in range(40))
    docs = spark.createDataFrame([(1, prose, "ru"), (2, prose, "tr-TR"), (3, prose, "en"), (4, prose, None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in quality_rules.good_documents(docs).collect()) == [1, 2]
    assert {r["doc_id"]: r["broken"] for r in quality_rules.judge(docs).collect()} == {
        1: [], 2: [], 3: ["stop_word_ratio"], 4: ["stop_word_ratio"]}
    sizes = spark.range(1).selectExpr("2000000L AS n_words")
    rules = tuple(r for r in quality_rules.RULES if r.measure == "n_words")
    assert sizes.where(quality_rules.passes(rules)).count() == 1


def without_later_windows(docs):
    first, out = {}, {}
    for number, text in docs:
        lines = text.split("\n")
        full = [(i, x.strip(SPACE)) for i, x in enumerate(lines) if x.strip(SPACE)]
        cut = set()
        for n in range(len(full) - 2):
            window, begin, end = tuple(x for _, x in full[n:n + 3]), full[n][0], full[n + 2][0]
            if window in first:
                owner, last = first[window]
                cut.update(range(max(begin, last + 1) if owner == number else begin, end + 1))
            else:
                first[window] = (number, end)
        out[number] = "\n".join(x for i, x in enumerate(lines) if i not in cut)
    return out


def test_later_windows_go_and_first_ones_stay(spark):
    given = [r for r in dict.fromkeys(rows())]
    found = line_windows.without_repeated_lines(spark.createDataFrame(given, SCHEMA)).collect()
    expected = without_later_windows([(r[0], r[1]) for r in given if r[1] is not None])
    assert {r["doc_id"]: r["text"] for r in found} == {r[0]: expected.get(r[0]) for r in given}


def test_text_that_repeats_itself_keeps_its_first_window(spark):
    docs = spark.createDataFrame([(1, "a\na\na\na\na"), (2, "a\na\na"), (None, None)], "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_windows.without_repeated_lines(docs).collect()}
    assert found == {1: ("a\na\na", 2), 2: ("", 3), None: (None, 0)}


def test_repeated_sentences_go_wherever_their_lines_break(spark):
    # Made-up prose. The passage stands inside longer lines, alone in one line, and in one sentence.
    passage = " ".join(f"Sentence {i} tells of the {i} ships that came in before dawn." for i in range(6))
    long = " and ".join(f"{i} ships with grain from the north" for i in range(12)) + "."
    docs = [(1, f"It begins here. {passage} It ends."), (2, f"Another start. {passage} Another end.\nLast line"),
            (3, passage), (4, f"One. {long} Two."), (5, f"{long}\nThree"), (6, "Yes. No. Fine. A"), (7, "Yes. No. Fine. B")]
    found = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in line_windows.without_repeated_lines(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {1: (docs[0][1], 1, 0), 2: ("Another start. Another end.\nLast line", 2, 1), 3: ("", 1, 1),
                     4: (docs[3][1], 1, 0), 5: ("Three", 2, 1), 6: (docs[5][1], 1, 0), 7: (docs[6][1], 1, 0)}
