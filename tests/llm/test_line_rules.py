"""Line rules on hand-made lines, and counts against a plain version."""

from random import Random

from cartwise.llm.line_rules import clean_lines, line_fails

PROSE = "The old mill stood by the river, and every morning its wheel began to turn before anybody was awake."
MENU = "Home | News | Sport | Weather | About us"


def test_lines_that_fail_and_lines_that_stay():
    failing = [MENU, "Home › Garden › Tools › Spades", "BUY!! NOW!! ONLY!! TODAY!!", "a### b$$$ c%%% d&&&", "© 2020 Example. All rights reserved."]
    assert all(line_fails(x.encode()) for x in failing)
    staying = [PROSE, "Chapter one", "Really?", "Great news!", "Prices rose by 5 % (or $3) last year, said the shop's owner.", PROSE + " It was licensed under the old law. " + PROSE]
    assert not any(line_fails(x.encode()) for x in staying)


def plain(text):
    words = text.split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip()]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(again),
        len(words) < 10 or 100 * len(again) > 20 * len(words),
    )


def test_counts_and_verdicts(spark):
    random = Random(3)
    texts = [None, "", " \n\t ", "One", PROSE, f"{MENU}\n{PROSE}\n\n{PROSE}", "\n".join([MENU] * 3 + [PROSE]), (PROSE + "\n") * 3000, "Straße café für alle. " * 2]
    texts += ["".join(random.choice(["A ", "a ", "b ", "é ", "\n", "# ", "x| "]) for _ in range(random.randrange(80))) for _ in range(60)]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(1, PROSE, "clash", 1), (None, PROSE, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")
    found = clean_lines(docs).collect()
    assert len(found) == len(rows)
    for row, (doc_id, text, *_) in zip(found, rows):
        assert row.doc_id == doc_id
        if len(text or "") < 10_000:
            assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == plain(text or "")
    assert [r.kept for r in found[:8]] == [False, False, False, False, True, False, False, False]
    assert found[5].text == f"{PROSE}\n" and found[5].lines_removed == 2
    assert found[3].text == "One" and found[0].text == "" and found[2].text == " \n\t "
    assert clean_lines(docs.limit(0)).collect() == []


def test_menus_alone_reject_a_document(spark):
    menus = "\n".join(f"Item {i} | Part {i} | Offer {i} | News {i}" for i in range(9))
    docs = spark.createDataFrame([(1, f"{PROSE}\n{menus}"), (2, f"{PROSE}\n{menus[:60]}")], "doc_id long, text string")
    assert {r.doc_id: (r.base_failed, r.kept) for r in clean_lines(docs, with_text=False).collect()} == {1: (False, False), 2: (False, True)}
