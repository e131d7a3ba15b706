"""Question sets over web pages: one document per address."""

import hashlib

from runlens.operators.evalsets import web_page_qa_eval_set


def test_questions_on_one_address_share_its_first_page(spark):
    schema = "row_no long, question string, url string, title string, html string, short_answers array<struct<text:array<string>>>"
    answer = [(["b ", "", "a"],), (None,), (["b"],)]
    rows = [
        (1, "unanswered?", "u1", "Not used", "<p>0</p>", [([" "],)]),
        (2, " q2 ", "u1", "Über (x)  y_z-1!", "<p>2</p>", answer),
        (3, "q3", "u1", "Later", "<p>3</p>", answer),
        (4, "q4", None, "", "<p>4</p>", answer),
        (5, "q5", "u5", "?!", "<p>5</p>", answer),
        (6, "q6", "u6", "No page", "", answer),
        (7, " ", "u7", "No question", "<p>7</p>", answer),
        (8, "q8", "u8", "No answers", "<p>8</p>", None),
    ]
    ev, pages = web_page_qa_eval_set(spark.createDataFrame(rows, schema))
    name = lambda title, url: f"nq_{title}_{hashlib.md5(url.encode()).hexdigest()[:8]}.html"
    names = {2: name("Über_x_y_z-1", "u1"), 3: name("Über_x_y_z-1", "u1"), 4: name("nq_doc", ""), 5: name("untitled", "u5")}
    assert {r.row_no: tuple(r)[1:] for r in ev.collect()} == {n: (f"q{n}", ["b", "a"], [x]) for n, x in names.items()}
    assert {(r.doc_id, r.html) for r in pages.collect()} == {(names[2], "<p>2</p>"), (names[4], "<p>4</p>"), (names[5], "<p>5</p>")}
