import base64
import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowmart.llm import lattice_score, page_text, quote_links, token_lengths
from tests.llm.texts import SCHEMA, rows, words


@pytest.fixture
def ranks(tmp_path):
    """A small vocabulary file made up for the test: all bytes and a few pieces."""
    pieces = [bytes([i]) for i in range(256)] + [b"th", b"the", b" the", b"ka", b"ra", b"to"]
    file = tmp_path / "pieces.tiktoken"
    file.write_bytes(b"".join(base64.b64encode(p) + b" %d\n" % i for i, p in enumerate(pieces)))
    return str(file)


def test_forward_sums_over_all_segmentations():
    pieces = [(p, end) for p in (b"a", b"b", b"ab", b"ba") for end in (False, True)]
    scores = np.log(np.random.default_rng(2).dirichlet(np.ones(8), 2))
    lattice, word = lattice_score.Lattice(pieces), b"abbab"
    total = 0.0
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        parts = [(word[a:b], b == len(word)) for a, b in zip([0, *ends], ends)]
        if all(p in pieces for p in parts):
            total += math.exp(sum(scores[int(i > 0)][pieces.index(p)] for i, p in enumerate(parts)))
    (_, found), = lattice_score.same_lengths(pa.array([word], pa.binary()))
    assert math.isclose(lattice.forward(found, lattice.arcs(found), scores[:, :, None])[0, -1, 0], math.log(total))


def test_baseline_and_finite_scores(spark, ranks):
    given = rows()
    found = lattice_score.score_texts(spark.createDataFrame(given, SCHEMA), ranks).collect()
    counts = Counter()
    for r in given:
        if zlib.crc32(str(r[0]).encode()) % 5 != 1:
            counts.update([*words(r[1]), ""])
    n, kinds = sum(counts.values()), len(counts)
    assert len(found) == len(given)
    for row in found:
        own = [*words(row["text"]), ""]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and -math.inf < row["score"] < 0


def test_partitions_without_texts_and_empty_tables(spark, ranks):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a b c"), (2, "b")], schema).coalesce(1).unionAll(
        spark.createDataFrame([(3, None), (4, None)], schema).coalesce(1))
    found = {r["doc_id"]: r for r in lattice_score.score_texts(docs, ranks).collect()}
    assert {i: r["n_tokens"] for i, r in found.items()} == {1: 4, 2: 2, 3: 1, 4: 1}
    assert all(math.isfinite(r["score"]) for r in found.values())
    assert lattice_score.score_texts(docs.limit(0), ranks).count() == 0


def test_held_out_texts_score_above_the_baseline(spark, sf):
    """The model must predict texts that it hasn't seen better than whole words do."""
    held_out = lattice_score.document_scores(spark, sf).where("held_out")
    score, base = held_out.selectExpr("sum(score)", "sum(base_score)").first()
    assert score > base


def test_probabilities_of_texts_stay_below_one(spark, tmp_path):
    """Texts of up to one word: their probabilities can't exceed those of all texts."""
    docs = spark.createDataFrame([(i, t, m) for i, (t, m) in enumerate(
        [("ab ab b", "x"), ("a ab", "y"), ("ba", None), ("ab", "x")] * 3)], "doc_id long, text string, lang string")
    file = tmp_path / "pieces.tiktoken"
    file.write_bytes(b"".join(base64.b64encode(p) + b" 0\n" for p in (b"a", b"b", b"ab")))
    every = ["".join(w) for n in range(1, 8) for w in itertools.product("ab", repeat=n)]
    # Held out, so that it is scored without being learned from.
    outside = [i for i in range(100, 5000) if zlib.crc32(str(i).encode()) % 5 == 1][:len(every) + 1]
    asked = spark.createDataFrame(list(zip(outside, ["", *every])), "doc_id long, text string")
    found = lattice_score.score_texts(docs.unionByName(asked, allowMissingColumns=True), str(file), language="lang")
    total = sum(10 ** r["score"] for r in found.where("doc_id >= 100").collect())
    assert 0.1 < total <= 1.0


def test_length_histogram_answers_every_limit(spark, ranks):
    docs = spark.createDataFrame(rows(), SCHEMA)
    sizes = [r[0] for r in token_lengths.encoded_lengths(docs, ranks).collect()]
    for r in token_lengths.length_histogram(token_lengths.encoded_lengths(docs, ranks)).collect():
        limit = r["n_tokens"]
        assert r["documents_longer"] == sum(n > limit for n in sizes)
        assert r["tokens"] == sum(n for n in sizes if n <= limit)
        assert r["tokens_truncated"] == sum(min(n, limit) for n in sizes)


def test_page_text(spark):
    template = "<nav>menu</nav><p>Shared notice of this site</p><p>{}</p><p>{}</p><div class='ad'>{}</div>"
    pages = [(i, f"http://host/{i}", template.format(f"Own text of page {i}, " * 5, f"more &amp;  more {i}", i))
             for i in range(4)]
    pages += [(9, None, None), (9, None, None), (10, "http://[", ""),
              (11, "http://host/x", "<h2>site</h2><article><p>Kept\n text<br><p>b</article><footer>no</footer>")]
    found = {r["page_id"]: r["text"] for r in page_text.main_texts(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[2] == ("Own text of page 2, " * 5).strip() + "\nmore & more 2"
    assert (found[9], found[10], found[11]) == ("", "", "Kept text\nb")


def test_pages_with_articles_are_compared_too(spark):
    # Invented pages. All have the same teaser, and two articles quote the same sentence.
    quote = "<p>Quoted sentence</p>"
    page = "<article><h2>Teaser</h2><p>Read this</p></article><article><h1>Title {0}</h1>{1}<p>{2}</p></article>"
    pages = [(i, f"http://host/{i}", page.format(i, quote * (i < 2), f"own text {i} " * 9)) for i in range(4)]
    pages.append((4, "http://other/", page.format(4, "", "own text")))
    found = {r["page_id"]: r["text"] for r in page_text.main_texts(
        spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found[1] == "Title 1\nQuoted sentence\n" + ("own text 1 " * 9).strip()
    assert found[2] == "Title 2\n" + ("own text 2 " * 9).strip()
    assert found[4] == "Teaser\nRead this\nTitle 4\nown text"


@pytest.mark.parametrize("html, text", [
    ("<form><nav>menu</nav><article><p>Own text</p></article></form>", "Own text"),
    ("<h1>Site</h1><form><p>Own text of a page in a form</p><p>and more</p></form>",
     "Site\nOwn text of a page in a form\nand more"),
    ("<div class='layout has-sidebar'><p>Own text</p><div class=sidebar>side</div></div>", "Own text"),
    ("<div class='no-header'><p>Own text</p></div>", "Own text"),
    ("<div class='modal'><main><p>Own text</p></main></div>", "Own text"),
    ("<p class='notice'>Notice<p>Own text<ul><li class='ad'>ad<li>item</ul><p>end", "Own text\nitem\nend"),
    ("<div><p class='notice'>Notice</div>Own text", "Own text"),
    ("<article><div class='article-header'><h1>Title</h1></div><p>Own text</p></article>", "Title\nOwn text"),
    ("<article><p>Own <span class='ad'>ad</span>text</p><div class='comments'><article>Comment</article></div>"
     "</article>", "Own text"),
    ("<p>Own text of the page</p><aside><article>Teaser</article></aside>", "Own text of the page"),
    ("<div class='site-footer'>no</div><div class='ad-slot'>no</div><header>no</header>Own text", "Own text"),
])
def test_side_elements_end_where_the_text_begins(html, text):
    found = page_text.lines(html)
    assert "\n".join([x for x, inside in found if inside] or [x for x, _ in found]) == text


def test_replies_are_linked_by_what_they_quote(spark):
    # An invented exchange. Message 3 is lost, so 4 hangs on what is quoted a level deeper.
    given = [("m", 1, "Shall we meet?"), ("m", 2, "Yes.\nOn Monday they wrote:\n> Shall we  MEET?"),
             ("m", 4, "Fine\n> When?\n> > Yes."), ("m", 5, "Another matter"), ("n", 1, None), ("n", 1, None),
             ("n", 2, "> Shall we meet?"), (None, None, "x")]
    found = quote_links.linked_conversations(
        spark.createDataFrame(given, "conv_id string, turn int, text string")).collect()
    assert len(found) == len(given)
    by_place = {(r["conv_id"], r["turn"]): (r["text"], r["reply_to"], r["conversation"], r["depth"]) for r in found}
    assert by_place[("m", 2)] == ("Yes.", 1, 1, 1)
    assert by_place[("m", 4)] == ("Fine", 2, 1, 2)
    assert by_place[("m", 5)] == ("Another matter", None, 5, 0)
    assert by_place[("n", 2)] == ("", None, 2, 0)


def test_replies_that_quote_in_part_are_linked(spark):
    # An invented exchange. All messages of one writer end with the same signature.
    signature = "\n--\nA. Writer, Harbour Office, Long Street 5"
    given = [(1, "Hello,\nthe boat is late." + signature),
             (2, "Hello,\nshall we meet on Monday? I can come at five.\n\nThe harbour is closed on Tuesday." + signature),
             (3, "Closed?\n> The harbour is closed\n> on Tuesday."), (4, "Yes\n> shall we meet on Monday?"),
             (5, "At six\n> shall we meet on Monday? I can come at five.\n> --\n> A. Writer, Harbour Office, Long Street 5"),
             (6, "No\n> Hello,\n> this message is lost, so nothing in it can be found again.")]
    given += [(n, f"Notice {n}" + signature) for n in range(10, 20)]
    given += [(30, "Why?\n> the boat is late.\n> --\n> A. Writer, Harbour Office, Long Street 5"),
              (31, "Fine\n> Notice 15\n> --\n> A. Writer, Harbour Office, Long Street 5")]
    found = quote_links.linked_conversations(spark.createDataFrame(
        [("m", *x) for x in given], "conv_id string, turn int, text string")).collect()
    assert {r["turn"]: r["reply_to"] for r in found if r["reply_to"]} == {3: 2, 4: 2, 5: 2, 30: 1, 31: 15}


def test_common_sentences_link_to_the_message_that_has_most_of_them(spark):
    # Invented messages. Ten hold one sentence of the quotation, ten the other, and only message 30 both.
    given = [(n, f"The ferry is late.\nNote {n}") for n in range(1, 11)]
    given += [(n, f"It sails at noon.\nNote {n}") for n in range(11, 21)]
    given += [(30, "The ferry is late.\nBring a coat.\nIt sails at noon."),
              (40, "Thanks\n> The ferry is late.\n> [...]\n> It sails at noon.")]
    found = quote_links.linked_conversations(spark.createDataFrame(
        [("m", *x) for x in given], "conv_id string, turn int, text string")).collect()
    assert {r["turn"]: r["reply_to"] for r in found if r["reply_to"]} == {40: 30}
