"""Web archive and page text on small made-up pages."""

import base64
import hashlib

from txmon.llm import main_text, warc

RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "u", "x" + RECORD * 3), (2, None, None), (3, "a\r\nb", ""), (5, "u", "é\r\n\r\nWARC/1.0\r\n"), (4, "u", "é\r\n\r\nWARC/1.0\r\n"), (9, "z", RECORD)]
    df = spark.createDataFrame([(*p, "other") for p in pages], "page_id long, url string, html string, digest string")
    warc.write_warc(df.coalesce(1), str(tmp_path / "w"))
    got = {r.record_id: r for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        data, row = (html or "").encode(), got[f"<urn:page:{page}>"]
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.payload_bytes == len(data)
        assert (row.record_type, row.refers_to) == (("response", None) if first == page else ("revisit", f"<urn:page:{first}>"))
        assert (bytes(row.payload) if row.payload is not None else None) == (data if first == page else None)


def test_false_record_starts(spark, tmp_path):
    """Pages made up to look like records with impossible lengths, and many starts
    without an end."""
    starts = ["WARC/1.1\r\nContent-Length: 99999999999999999999\r\n\r\n", f"WARC/1.1\r\nContent-Length: {'9' * 5_000}\r\n\r\n", "WARC/1.1\r\n" * 50_000]
    starts += ["WARC/1.1\r\nContent-Length: 900000\r\n\r\n" * 20_000, "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 9]
    df = spark.createDataFrame(list(enumerate(starts)), "page_id long, html string").selectExpr("*", "'u' AS url")
    warc.write_warc(df, str(tmp_path / "w"))
    got = {r.record_id: bytes(r.payload).decode() for r in warc.read_warc(spark, str(tmp_path / "w")).collect()}
    assert got == {f"<urn:page:{i}>": html for i, html in enumerate(starts)}


def test_short_payloads_can_be_kept_whole(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    warc.write_warc(df, str(tmp_path / "w"), min_revisit_bytes=3)
    assert {r.record_type for r in warc.read_warc(spark, str(tmp_path / "w")).collect()} == {"response"}
    warc.write_warc(df.where("false"), str(tmp_path / "none"))
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0


def page(i, body):
    return f"<html><head><title>T</title><script>var x='<p>no</p>'</script></head><body>{body.format(i=i)}</body>"


ARTICLE = '<nav><a>Menu</a></nav><div class="cookie-notice">ok?</div><article><h1>Same</h1><p>One &amp;\n two<p>Copy</article><footer>f{i}</footer>'
PLAIN = (
    "<div id=top>My site</div><div class=c><h2>Story {i}</h2><p>Body {i} is <i>here</i><br>now<p>More {i}</div>"
    '<div class="comment-list"><p>nice {i}</div><form>{i}</form><div>All rights reserved</div>')


def test_main_text(spark):
    rows = [(i, f"http://one.example/{i}", page(i, ARTICLE)) for i in range(5)]
    rows += [(i, f"http://two.example/{i}", page(i, PLAIN)) for i in range(10, 15)]
    rows += [(20, None, None), (21, "::no url", ""), (22, "http://alone.example/", "<p>a &lt; b</p><div>" * 400 + "deep")]
    df = spark.createDataFrame([(*r, 1, "w") for r in rows], "page_id long, url string, html string, text int, wrapper string")
    got = {r.page_id: r for r in main_text.extract_main_text(df).collect()}
    assert len(got) == len(rows)
    assert {got[i].text for i in range(5)} == {"Same\nOne & two\nCopy"}
    assert got[12].text == "Story 12\nBody 12 is here now\nMore 12" and got[12].n_chars == len(got[12].text)
    assert got[20].text == got[21].text == "" and got[20].n_chars == 0
    assert got[22].text.startswith("a < b\na < b") and got[22].text.endswith("deep")
    assert main_text.extract_main_text(df.where("false")).count() == 0


def test_wrapper_marks_constant_text():
    trees = [main_text.page_wrapper(main_text.page_tree(page(i, PLAIN))) for i in range(4)]
    merged = trees[0]
    for tree in trees[1:]:
        merged = main_text.merge_wrappers(merged, tree)
    body = merged[main_text.CHILDREN][0][main_text.CHILDREN][0]
    slots = {n[main_text.LABEL]: n for n in body[main_text.CHILDREN]}
    assert slots["div top"][main_text.TEXT] and slots["div top"][main_text.PAGES] == 4
    assert slots["div c"][main_text.CHILDREN][0][main_text.TEXT] is None


def read_host(pages):
    """Texts of the pages of one host."""
    trees = [main_text.page_wrapper(main_text.page_tree(html)) for html in pages]
    merged = trees[0]
    for tree in trees[1:]:
        merged = main_text.merge_wrappers(merged, tree)
    rules = main_text.reading_rules(merged)
    return [main_text.main_text(html, rules) for html in pages]


def test_template_text_inside_articles_is_left_out():
    def story(i):
        return [f"Story {i}", *(f"Part {i}.{k}" for k in range(i % 4 + 1))]

    notice = "<div>Made for you by our <b>members</b></div>"
    pages = ["<article>" + "".join(f"<p>{x}</p>" for x in story(i)) + (notice.replace("div", "p") if i != 1 else "") + "</article>" for i in range(12)]
    assert read_host(pages) == ["\n".join(story(i)) for i in range(12)]
    pages = [f"<body>{notice}<div>Only {i}</div>" for i in range(5)]
    assert read_host(pages) == [f"Only {i}" for i in range(5)]


def test_short_article_teasers_do_not_hide_the_text():
    pages = [f"<div><p>A long story about the number {i}</p></div><article>Next: {i + 1}</article>" for i in range(5)]
    assert all(f"A long story about the number {i}" in text for i, text in enumerate(read_host(pages)))


def test_names_alone_drop_no_content():
    layouts = ('<div class="content no-sidebar"><h1>Story {i}</h1><p>Body {i}</p></div>',
               '<div class="no-sidebar"><article class="post category-social"><h1>Story {i}</h1><p>Body {i}</p></article></div>')
    for layout in layouts:
        pages = [layout.format(i=i) + f'<div class="comments">ok {i}</div>' for i in range(5)]
        assert read_host(pages) == [f"Story {i}\nBody {i}" for i in range(5)]
        assert main_text.main_text(layout.format(i=1)) == "Story 1\nBody 1"


def test_wrappers_do_not_grow_with_the_pages(spark):
    def story(i):
        word = "".join(chr(97 + int(d)) for d in str(i))
        return f'<div id="post-{i}" class="post-{i} entry"><p>Story {i}</p></div><div id="{word}">Own {i}</div><p>Read more of it</p>'

    rows = [("one.example", story(i)) for i in range(600)]
    df = spark.createDataFrame(rows, "host string, html string").repartition(7)
    found = main_text.host_wrappers(df).collect()
    assert len(found) == 1 and len(found[0].wrapper) < 2_000
    wrapper = main_text.json.loads(found[0].wrapper)
    assert wrapper[main_text.PAGES] == 600
    assert main_text.main_text(story(700), main_text.reading_rules(wrapper)) == "Story 700\nOwn 700"


def test_comments_and_adverts_go_whatever_their_size():
    comments = "<div class='comments'>" + "".join(f"<p>A long reader comment {{i}} {k}</p>" for k in range(30)) + "</div>"
    layout = "<div class='text'><p>Short story {i}</p></div><div class='ad'>Buy {i}</div>" + comments
    for n in (1, 2, 8):
        assert read_host([layout.format(i=i) for i in range(n)]) == [f"Short story {i}" for i in range(n)]
    assert main_text.main_text(layout.format(i=7)) == "Short story 7"
    threads = "<article><p>Story</p></article><div id='comments'><article class='comment'>Nice</article></div>"
    assert main_text.main_text(threads) == "Story"
    # The name means something else where nothing but it is there.
    assert main_text.main_text("<div class='notice'><p>The whole page</p></div>") == "The whole page"


def test_rare_adverts_go_on_a_large_host():
    pages = [f"<div><p>Story {i}</p>{'<p class=sponsored>Buy now</p>' if i % 40 == 0 else ''}</div>" for i in range(400)]
    assert read_host(pages) == [f"Story {i}" for i in range(400)]


def test_shared_headings_stay_before_own_text():
    story = "<article><h1>Story {i}</h1><h2>Summary</h2><p>In short {i}</p><section><h2>Details</h2><div><p>At length {i}</p></div></section><h2>Share this</h2></article>"
    assert read_host([story.format(i=i) for i in range(6)]) == [f"Story {i}\nSummary\nIn short {i}\nDetails\nAt length {i}" for i in range(6)]
