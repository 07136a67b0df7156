"""URL verdicts, page text, pieces and quality on small and odd rows."""

import numpy as np

from cartwise.llm.corpus import piece_model
from cartwise.llm.page_text import extract_articles
from cartwise.llm.piece_codec import PieceCodec, encode_documents
from cartwise.llm.quality_model import score_bytes, train
from cartwise.llm.url_filter import Rule, judge_urls

RULES = (Rule("block", "net", "/"), Rule("allow", "a.net", "/en/"))


def test_url_verdicts(spark):
    urls = ["http://X.A.net/en/1?q", "https://a.net/de", "http://bad.org/x/#top", "http://ok.org/x", None, "no scheme", "http://net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://www.bad.org/x?utm_source=a",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, listed).collect()}
    assert got == {
        0: ("x.a.net", "/en/1", "a.net/en/", "allow"),
        1: ("a.net", "/de", "net/", "block"),
        2: ("bad.org", "/x/", None, "block"),
        3: ("ok.org", "/x", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("net", "", None, "allow"),
    }


def test_page_text(spark):
    page = """<nav><a href=/>Menu</a></nav><div class="side-bar sidebar">More</div><article><h1>A &amp; B</h1><p>One
      <b>two</b><br>three<p>Four</article><div class="comments"><p>First!</div><footer>Foot</footer><script>"</p>"</script>"""
    rows = [(1, "http://h/1", page), (2, None, None), (3, "http://h/2", ""), (4, "http://h/3", "plain < text")]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\nOne two three\nFour", 2: "", 3: "", 4: "plain < text"}


def test_titles_stay_and_marked_blocks_go(spark):
    rows, want = [], {}
    for i, n in enumerate((1, 40, 3000)):
        body = [f"Sentence {k} of a hand-made article about rivers." for k in range(n)]
        text = "".join(f"<p>{x}</p>" for x in body)
        page = f"""<body><nav>Menu</nav><article><h1>The title</h1><div class="text">{text}<p class="advert">Buy this<p class="comment">Nice!
          <p class="share-price">Shares rose.</p></div></article><ul class="comment-list"><li>Hello</ul><footer>Foot</footer></body>"""
        rows.append((i, f"http://h{i}/x", page))
        want[i] = "\n".join(["The title", *body, "Shares rose."])
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, path string")
    assert {r.page_id: r.text for r in extract_articles(pages).collect()} == want
    assert extract_articles(pages.limit(0)).collect() == []


def test_pieces_come_back_and_match_the_library(spark):
    import sentencepiece

    texts = ["", " ", "a  b ", "x" * 300 + "the" * 40, "日本語😀\n\n x", "\t\x00a", "The other day."]
    codec, library = PieceCodec(piece_model()), sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    ids, at = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == library.encode(texts)
    rows = [(i, t) for i, t in enumerate([*texts, "a▁b", None])] + [(None, "no id")]
    assert all(r.restored for r in encode_documents(spark.createDataFrame(rows, "doc_id long, text string"), piece_model()).collect())
    ways = {tuple(codec.encode(["international understanding"], np.array([k]), 0.5)[0]) for k in range(20)}
    assert len(ways) > 1


def test_dropout_cuts_each_occurrence_on_its_own(spark):
    codec = PieceCodec(piece_model())
    word = " international"
    ids, at = codec.encode([word * 4000, word * 4000], np.array([1, 2]), 0.1)
    assert [codec.decode(ids[a:b].tolist()) for a, b in zip(at, at[1:])] == [word * 4000] * 2
    alone = {tuple(codec.encode([word[1:]], np.array([k]), 0.1)[0]) for k in range(400)}
    assert len(alone) > 4
    assert ids[: at[1]].tolist() != ids[at[1] :].tolist()
    copies = spark.createDataFrame([(1, word * 50, c) for c in (1, 2)], "doc_id long, text string, copy int")
    cuts = [{tuple(r.pieces) for r in encode_documents(copies, piece_model(), seed=s, copy="copy").collect()} for s in (0, 1)]
    assert len(cuts[0] | cuts[1]) == 4


def test_quality_of_clear_cases():
    good = [f"the cat number {i} sat on the mat and looked at the moon ".encode() * 8 for i in range(60)]
    bad = [f"$$$ {i} ### *** %%% &&& ".encode() * 20 for i in range(60)]
    network = train([(t, label) for texts, label in ((good, 1), (bad, 0)) for t in texts[:40]])
    assert score_bytes(network, good[40:]).min() > 0.5 > score_bytes(network, bad[40:]).max()
    assert ((0 <= (s := score_bytes(network, [b"", None, b"a" * 300_000]))) & (s <= 1)).all()
