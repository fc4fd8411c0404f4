"""Text extraction, web archives and nearest neighbours on small rows."""

import hashlib
import io
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeledger.llm import extraction, nearest, warc

PAGES = {
    "<nav><a href=x>Home</a></nav><article><h1>A &amp;amp; B</h1><p>One  <b>t</b>wo<br>three<p>Four</article><footer>end</footer>": "A &amp; B One two three Four",
    "<body><div class='sidebar'>Links</div><div><h2>Title</h2><p>Some long text of the page, with words.</p><p>More of it here.</p></div>"
    "<div id=comments><p>I disagree with all of this text.</p></div><form>Name</form>": "Title Some long text of the page, with words. More of it here.",
    "<article>x<script>var t='</p>'; a<b</script><div class=ad>buy</div> y<!-- <p>no</p> -->": "x y",
    "plain text": "plain text", "": "", "<p></p>": "", "<article>cut off <a href='": "cut off",
}


def test_main_text():
    assert {page: extraction.main_text(page) for page in PAGES} == PAGES
    assert extraction.main_text(None) == ""
    assert len(extraction.main_text("<article>" + "<p>word " * 50_000)) == 50_000 * 5 - 1


def test_text_after_odd_tags_is_kept():
    pages = {
        "<article>1 <é 2 <中文> 3": "1 <é 2 <中文> 3",
        "<article>1 <svg/> 2 <math /> 3": "1 2 3",
        "<article><button>1 <p>2</p> <select>3 <p>4</p> <object>5": "1 2 3 4 5",
        "<article>1 <button>2 <button>no</button> <svg/> 3 <svg><svg>no</svg>no</svg> 4": "1 2 3 4",
    }
    assert {page: extraction.main_text(page) for page in pages} == pages


def test_names_that_only_begin_like_those_of_menus_are_kept():
    text = "<p>Some long text of the page, with words. And a second sentence, as long as this.</p>"
    pages = {
        f"<article>{text}<h2 id=related-work>Related work</h2>{text}<h2 id='comments'>Comments</h2>{text}</article>": ("Related work", "Comments"),
        f"<article>{text}<h2 id='comments-on-method'>On the method</h2>{text}<section class='social-history'>{text}</section></article>": ("On the method",),
        f"<div>{text}{text}</div><div class='related-work'>{text}{text}</div>": (),
    }
    for page, headings in pages.items():
        found = extraction.main_text(page)
        assert found.count("second sentence") == page.count("second sentence") and all(h in found for h in headings)
    left_out = f"<article>{text}<div class='comment-list'>{text}</div><div class='promo-of-week'><a href=x>Buy</a></div></article><div class=ad>{text}</div>"
    assert extraction.main_text(left_out) == extraction.main_text(f"<article>{text}")


def test_density_finds_the_article_without_names(monkeypatch):
    links = "".join(f"<li><a href=/{k}>Topic {k}</a></li>" for k in range(12))
    text = "<p>Some long text of the page, with words.</p><p>More of it here, and more again.</p>"
    page = f"<div><ul>{links}</ul></div><div>{text}</div>"
    assert extraction.main_text(page) == "Some long text of the page, with words. More of it here, and more again."
    monkeypatch.setattr(extraction.Page, "densities", lambda self: ([1.0] * len(self.tag), [1.0] * len(self.tag)))
    assert "Topic 3" in extraction.main_text(page)


def test_unclosed_tags_take_time_in_proportion():
    start = time.process_time()
    assert extraction.main_text("<div>a</section>" * 80_000).count("a") == 80_000
    assert time.process_time() - start < 20


def test_forms_around_the_article_are_kept():
    pages = {
        "<form id=page><div class=menu>Menu</div><article><p>One</p><p>Two</p></article></form>": "One Two",
        "<form id=page><div class=menu>Menu</div><div><p>One two three.</p><p>Four five six.</p></div></form><p>end</p>": "One two three. Four five six. end",
        "<main><p>One</p></main><form>Your name and address, and all else that we ask</form>": "One",
    }
    assert {page: extraction.main_text(page) for page in pages} == pages


def test_archives_return_what_was_written(spark):
    big = "é" * 600
    rows = [(1, "http://a", big), (2, None, big), (5, "http://b", big), (3, "u", "small"), (4, "u", "small"), (6, "u", None), (7, "u", "x\r\n\r\nWARC/1.1" * 90)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    folder = "file://" + tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = warc.read_archives(warc.write_archives(pages, folder, archive_bytes=1)).collect()
    got = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in records}
    expected = {i: (i in (1, 2), len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in rows}
    assert got == {i: ("revisit" if again else "response", 5 if again else None, size, digest) for i, (again, size, digest) in expected.items()}
    assert {r.page_id: bytes(r.payload).decode() for r in records if r.payload is not None} == {i: h or "" for i, _, h in rows if i not in (1, 2)}
    assert warc.read_archives(warc.write_archives(pages.where(F.lit(False)), folder)).collect() == []


def test_pages_that_share_an_id_keep_their_own_content(spark):
    rows = [(1, "u", "a" * 2000), (2, "u", "a" * 2000), (1, "u", "b" * 2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = warc.read_archives(warc.write_archives(pages, "file://" + tempfile.mkdtemp(prefix="run-", dir="/tmp"))).collect()
    got = sorted((r.page_id, r.record_type, r.payload and bytes(r.payload)[:1]) for r in records)
    assert got == [(1, "response", b"b"), (1, "revisit", None), (2, "response", b"a")]


def test_broken_archives_are_errors():
    data = warc.record(1, "u", b"payload", hashlib.sha1(b"payload").hexdigest(), None)
    assert [body for _, body in warc.read_records(io.BytesIO(data * 3))] == [b"payload"] * 3
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(data[:-9])))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(warc.record(1, "u", b"payload", "0" * 40, None))))


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [(k, rng.normal(size=8).astype("f4").tolist()) for k in range(300)]
    vectors += [(400, vectors[0][1]), (420, vectors[0][1]), (401, None), (402, [0.0] * 8), (403, [float("nan")] * 8), (404, [None] * 8), (440, [1.0, 2.0]), (441, [])]
    found = nearest.nearest(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5, cell=64).collect()
    sound = vectors[:302]
    expected = set()
    for i, v in sound:
        if i % 20 == 0:
            scores = sorted((-float((np.array(v, "f8") * np.array(w, "f8")).sum()), j) for j, w in sound if j != i)
            expected |= {(i, k + 1, j, -s) for k, (s, j) in enumerate(scores[:5])}
    assert {tuple(r) for r in found} == expected
