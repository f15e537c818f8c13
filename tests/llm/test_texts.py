import hashlib
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from greenledger.llm import fingerprint, main_text, token_count


def test_next_document_and_edits(spark):
    chance = random.Random(8)
    texts = {i * 3: "".join(chance.choice("abcdé 漢") for _ in range(chance.randint(0, 400))) for i in range(60)}
    texts[9] = None
    texts |= {10 ** 18 + 1: "far from the others", None: "without an id"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprint.fingerprint_with_edits(docs).collect()}
    ids = [*sorted(texts.keys() - {None}, reverse=True), None]
    assert found.keys() == texts.keys()
    for here, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, following = texts[here] or "", texts[after] or ""
        new = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert found[here].edited_sha256 == hashlib.sha256(new.encode()).hexdigest()
        assert found[here].n_chars == len(text)
        assert found[here].near_next == fingerprint.likeness(fingerprint.sketch(text), fingerprint.sketch(following))


def test_containment_estimate():
    chance = random.Random(9)
    small, rest = ("".join(chance.choice("abcdefgh ") for _ in range(n)) for n in (20_000, 400_000))
    marks = fingerprint.sketch(small), fingerprint.sketch(rest + small), fingerprint.sketch(rest)
    assert fingerprint.likeness(marks[0], marks[1]) > 0.99
    assert fingerprint.likeness(marks[0], marks[2]) < 0.01
    half = fingerprint.sketch(small[:10_000] + rest[:10_000])
    assert fingerprint.likeness(marks[0], half) == pytest.approx(0.5, abs=0.05)


def test_fingerprints_of_odd_rows(odd_docs):
    rows = fingerprint.fingerprint_with_edits(odd_docs).collect()
    assert len(rows) == 9
    assert len({r.fingerprint for r in rows if r.doc_id in (4, 5)}) == 1
    assert {r.fingerprint for r in rows if r.doc_id < 2} == {""}
    copies = odd_docs.select("text").withColumn("doc_id", F.lit(1).cast("long"))
    assert fingerprint.fingerprint_with_edits(copies).count() == 9
    assert fingerprint.fingerprint_with_edits(odd_docs.limit(0)).count() == 0
    alone = fingerprint.fingerprint_with_edits(odd_docs.where("doc_id = 3")).first()
    assert alone.near_next == 1


def test_spliced_counts_equal_whole_encoding(tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    counter, whole = token_count.PieceCounter(path), SentencePieceProcessor(model_file=path)
    chance = random.Random(10)
    parts = ["a", "b", "ab", "é", " ", "  ", "\n", "漢字", "😀", "the", "ing", "▁", "<s>", "\x00", "\t", "...", "10"]
    for _ in range(1500):
        few = chance.sample(parts, chance.randint(1, 8))
        text = "".join(chance.choice(few) for _ in range(chance.randint(10, 300)))
        assert counter.count(text, chance.choice([16, 24, 64]), chance.choice([2, 4, 8])) == len(whole.encode(text))


def test_token_counts_of_odd_rows(odd_docs, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    whole = SentencePieceProcessor(model_file=path)
    rows = token_count.count_tokens(odd_docs, path).collect()
    for r in rows:
        assert r.n_tokens == len(whole.encode(r.text or "")) and r.n_bytes == len((r.text or "").encode())
        assert r.over_limit == (r.n_tokens > 4096)
    assert len(rows) == 9 and token_count.count_tokens(odd_docs.limit(0), path).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body class="no-sidebar">
<header><h1>Site name</h1></header><ul class="menu"><li><a href="/">Home</a></li><li><a href="/x">X</a></li></ul>
<div id=content><h1>Heading &amp; more</h1><p>First   <b>para</b>graph<br>goes on.<script>var t="</p>";</script>
<p>Short.</p><div class="ad">Buy now</div><p>Last &copy; &#233;</p></div>
<div class="cookie-notice">We use cookies</div><section id="comments"><p>Great read!</p></section>
<form><p>Sign up</p></form><footer>Imprint</footer></body></html>"""


def test_article_without_page_furniture():
    assert main_text.main_text(PAGE) == "Heading & more\nFirst paragraph goes on.\nShort.\nLast © é"
    cut = PAGE[:PAGE.index("Last") + 4]
    assert main_text.main_text(cut) == "Heading & more\nFirst paragraph goes on.\nShort.\nLast"


def test_interrupted_article_is_whole():
    links = "".join(f'<li><a href="/{i}">Link number {i}</a></li>' for i in range(3))
    ads = '<div class="ad">Buy now</div>' * 3
    parts = ["First part of the text.", "<a href='/x'>Mostly a link</a> here", "Second part of it.", "Third part, the last."]
    body = f"<p>{parts[0]}</p><p>{parts[1]}</p><ul>{links}</ul><p>{parts[2]}</p>{ads}<p>{parts[3]}</p>"
    whole = "\n".join([parts[0], "Mostly a link here", *(f"Link number {i}" for i in range(3)), *parts[2:]])
    menu = '<ul><li><a href="/">Home</a></li></ul>'
    assert main_text.main_text(f"{menu}<article>{body}</article>{menu}<p>Imprint</p>") == whole
    assert main_text.main_text(f"{menu}<div>{body}</div>{menu}") == whole
    assert main_text.main_text(f"<p>{'Long text. ' * 20}</p>{ads}<p>Imprint</p>") == ("Long text. " * 20).strip()


def test_wrappers_and_omitted_end_tags_keep_the_article():
    text = "<p>The text of the article.</p><p>It goes on.</p>"
    plain = "The text of the article.\nIt goes on."
    for page in (f'<div class="content has-sidebar">{text}</div>', f'<article class="post comments-open">{text}</article>',
                 f'<div class="sidebar layout"><article>{text}</article></div>', f'<form id="search-page">{text}</form>',
                 f'<p class="notice">We moved.{text}', f'<ul><li class="ad">Buy<li>{text}</ul>',
                 f'<article><p class="notice">We moved.{text}</article>',
                 f'{text}<div class="comments"><p>{"So true! " * 30}</p></div>'):
        assert main_text.main_text(page) == plain, page


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "plain < text"), (4, "u", "<div"), (5, "u", PAGE)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert [found[i].text for i in range(1, 5)] == ["", "", "plain < text", ""]
    assert found[5].n_chars == len(found[5].text)
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
