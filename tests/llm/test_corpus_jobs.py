"""Corpus jobs against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import (
    embeddings, html_text, near_copies, packing, pieces, repeats, sharding, token_counts, warc,
)
from marquee.llm.common import tokenizer_file
from marquee.llm.components import components

# Invented prose: passages, copies, repeats and odd characters made up for these tests.
PASSAGE = "the quiet harbour kept its lamps lit while nine grey boats came slowly home through heavy rain "
TEXTS = [
    None, "", " ", "one", "two words", PASSAGE * 2, PASSAGE + "and then the bells began", "intro. " + PASSAGE,
    PASSAGE + "and then the bells began", PASSAGE.upper(), "naïve café 日本語 👩‍👩‍👧 \x1c x\ty\n\nz " * 9, "ab" * 200, "a" * 300,
    "line one\nline two\nline one\n\n" * 4, "<s> </s> <|endoftext|> ▁x  double  space ", "w " * 6000, "$% & | *" * 3,
    " ".join(f"word{i}" for i in range(120)), " ".join(f"word{i}" for i in range(1, 121)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else "web", i, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard string")


def write(folder: Path, **tables) -> str:
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, docs, tmp_path_factory):
    labels = spark.createDataFrame([(6, 1, 0), (7, 1, None), (8, None, 1)], "doc_id long, quality int, toxic int")
    return write(tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels)


@pytest.fixture(scope="module")
def empty(docs, tmp_path_factory):
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    vectors = docs.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0).cast("float")).alias("embedding"))
    tables = {"documents": docs, "labels": labels, "pages": pages, "embeddings": vectors}
    return write(tmp_path_factory.mktemp("empty"), **{n: t.limit(0) for n, t in tables.items()})


def test_token_totals(spark, corpus):
    encode = token_counts._encoding(tokenizer_file("byte_bpe_50k.tiktoken")).encode_ordinary
    lengths = [len(encode(t or "")) for i, t in enumerate(TEXTS) if i % 5]
    rows = [r for r in token_counts.token_totals(spark, corpus).collect() if r.source == "web"]
    assert {r.length: r.documents for r in rows} == Counter(lengths)
    for r in rows:
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
        assert r.tokens_at_least == sum(n for n in lengths if n >= r.length)
        assert r["quantile"] == pytest.approx(sum(n <= r.length for n in lengths) / len(lengths))


@pytest.mark.parametrize("run", [" " * 60_000, "\n \t" * 20_000, " " * 59_999 + "\n"])
def test_long_white_space_is_counted_exactly(run):
    encoding = token_counts._encoding(tokenizer_file("byte_bpe_50k.tiktoken"))
    for text in ("x" + run + "y", run, run + "y. " + run, "x " + run + "1", "x" + run, run + "'s z"):
        assert token_counts.token_count(encoding, text) == len(encoding.encode_ordinary(text))
    assert token_counts.token_count(encoding, "a" + "\n" * 2_000_000 + "b") == 1_000_003


def test_word_ids_equal_those_of_whole_texts():
    """Marks, cases and scripts at which splitting a text into words could go wrong; invented for this test."""
    from tokenizers import Tokenizer

    model = tokenizer_file("word_bpe_49k.json")
    texts = [
        "İstanbul ΟΔΟΣ. ΣΑΣ, x", "a.. b.' c's. d't, 5. 55.", "é. É, e\u0301.", "<|endoftext|>. x", "\x1c a.\x1d b", ". , ..",
        "don't. 'S. It's, x’s.", "ǅ. ß. ẞ", "A; B; c:", "", " ", PASSAGE, PASSAGE.upper(),
    ]
    encode, whole = packing._word_ids(model), Tokenizer.from_str(model.decode())
    expected = [array("I", whole.encode(t, add_special_tokens=False).ids).tobytes() for t in texts]
    assert encode(texts) == expected and encode(texts) == expected


def test_shards_hold_near_equal_bytes_at_gapless_positions(spark, corpus):
    rows = sharding.shard_documents(spark, corpus, shards=3).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(TEXTS)
    }
    for shard in {r.shard for r in rows}:
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))


def test_rebalancing_moves_few_slots():
    sizes = {s: (100 + s % 7, 1) for s in range(400)}
    before = sharding.assign(sizes, 4)
    after = sharding.rebalance(before, sizes, 5)
    load = Counter()
    for slot, shard in after.items():
        load[shard] += sizes[slot][0]
    assert max(load.values()) - min(load.values()) < 107
    assert sum(after[s] != before[s] for s in after) <= 0.22 * len(sizes)  # a fifth goes to the new shard


def test_packing_places_every_id_once(spark, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    rows = packing.pack_documents(spark, corpus).collect()
    for doc, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert [r.start for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= packing.CAPACITY


def test_differencing_fills_windows():
    lengths = np.random.default_rng(1).lognormal(6.5, 1, 900)  # spread like the lengths of web documents
    sizes = np.minimum(lengths.astype(int) + 1, packing.CAPACITY)
    windows = np.bincount(packing.pack_group(sizes), sizes)
    assert windows.max() <= packing.CAPACITY
    assert windows.mean() > 0.97 * packing.CAPACITY


@pytest.mark.parametrize("block_bytes", [500, 1 << 23])
def test_repeated_passages(spark, corpus, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    found = {r.doc_id: tuple(r)[1:] for r in repeats.repeated_passages(spark, corpus).collect()}
    seen: dict[bytes, int] = {}
    for doc, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if seen.setdefault(data[i:i + 50], doc) < doc:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        assert found[doc] == (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_pieces_equal_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    for r in pieces.encode_texts(docs, model).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_bos=True, add_eos=True)
        assert list(array("I", r.ids)) == ids
        assert r.decoded.decode() == library.decode(ids)


def shingle_sets(size: int) -> dict[int, set]:
    lower = str.maketrans(near_copies.UPPER, near_copies.LOWER)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) for i, t in enumerate(TEXTS)}
    return {i: {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} - {()} for i, w in words.items()}


@pytest.mark.parametrize("block", [4000, 2])
@pytest.mark.parametrize("size", [2, 5])
def test_near_copies(spark, docs, size, block, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    sets = shingle_sets(size)
    label = {i: i for i in sets}
    for b in sets:
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(docs, size).collect()}
    assert found == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_sketches_of_a_shortened_text_are_alike():
    """The estimate looks at the smallest values of the union only, not at all that either sketch holds."""
    whole = np.arange(0, 10 * near_copies.RETAINED, 10)
    # 18 of the 32 smallest values of the union are shared, and 18 of all 46.
    part = np.r_[whole[:18], whole[-1] + 1 + np.arange(14)]
    few = [3, 5, 8, 13, 21]
    left, right = (near_copies._sketch_matrix(x) for x in ([whole, few, few, [1]], [part, few[:4], [3, 4, 6, 7], [2]]))
    assert near_copies._alike(left, right).tolist() == [True, True, False, False]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LIST_BLOCK", 40)
    monkeypatch.setattr(embeddings, "QUERY_BLOCK", 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [list(map(float, centres[i % 12] + rng.normal(size=16) * 0.3)) for i in range(300)]
    rows += [rows[0]] * 5 + [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3, [], [2.0] * 3]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    unit = np.array(rows[:305], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(305)
    for _ in range(305):
        label = np.minimum(label, np.where(linked, label[None], 305).min(axis=1))
    expected = {i: (int(linked[i].sum()), int(label[i])) for i in range(305)} | {i: (0, i) for i in range(305, len(rows))}
    expected |= {309: (1, 309), 311: (1, 309)}  # equal direction, in a length of their own
    assert {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(frame).collect()} == expected


def test_vectors_meet_once_in_bounded_cells(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LIST_BLOCK", 40)
    monkeypatch.setattr(embeddings, "QUERY_BLOCK", 50)
    dealt = spark.range(800).selectExpr("id % 400 as vec_id", "0L as list", "id < 400 as member")
    cells: dict[tuple, tuple[list, list]] = {}
    for r in embeddings._cells(dealt).collect():
        cells.setdefault((r.block, r.query_block), ([], []))[r.member].append(r.vec_id)
    assert max(len(queries) for queries, _ in cells.values()) < 100
    assert max(len(members) for _, members in cells.values()) < 80
    met = Counter((q, m) for queries, members in cells.values() for q in queries for m in members)
    assert len(met) == 400 * 400 and set(met.values()) == {1}


# A made-up page with everything that surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><div id=main><h2>Boats &amp; lamps</h2><p>The quiet <b>harbour</b> kept
its lamps&nbsp;lit.<p>Nine grey boats came <a href=/c>slowly home</a>.<div class="ad">Buy now</div><p>It rained.</div>
<aside>Most read</aside><form><input name=q>Search</form><div class="comments"><p>First!</div><footer>&copy; us</footer>"""


def test_main_text():
    assert html_text.main_text(PAGE) == (
        "Boats & lamps\nThe quiet harbour kept its lamps lit.\nNine grey boats came slowly home.\nIt rained."
    )
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""
    assert html_text.main_text("no <i>markup</i> &lt;here&gt;") == "no markup <here>"


def paragraphs(name: str, count: int, size: int = 300, tag: str = "p") -> tuple[str, list[str]]:
    """Markup and lines of made-up paragraphs of ``size`` characters."""
    lines = [f"{name}{i} ".ljust(size, "x") for i in range(count)]
    return "".join(f"<{tag}>{line}</{tag}>" for line in lines), lines


# Made-up surroundings of a page, told by their labels only.
LABELLED = (
    '<div class="site-header"><h2>Site name</h2></div><div class="top-nav">Home</div><div class="sidebar"><p>Some words beside it.</p></div>'
    '<div class="post-comments"><p>I liked this, said a reader.</p></div>'
)


@pytest.mark.parametrize("label", ["content has-sidebar", "no-sidebar", "with-nav", "post search-result", "article-header", "comments-open", "modal"])
def test_main_text_in_containers_with_layout_labels(label):
    body, lines = paragraphs("a", 8)
    page = f'<body>{LABELLED}<div class="{label}"><h1>Boats</h1>{body}</div><footer>us</footer></body>'
    assert html_text.main_text(page).split("\n") == ["Boats", *lines]


def test_main_text_with_titles_and_long_surroundings():
    body, lines = paragraphs("a", 8)
    for inner in [
        f"<article><header><h1>Boats</h1></header>{body}</article>",
        f'<main><div class="post-header"><h1>Boats</h1></div><div>{body}</div></main>',
        f'<div class="post"><div class="article-header"><h1>Boats</h1></div><div>{body}</div></div>',
        f'<form id="page"><div><h1>Boats</h1>{body}</div></form>',
    ]:
        assert html_text.main_text(f"<body>{LABELLED}{inner}</body>").split("\n") == ["Boats", *lines]
    for longer in [f'<div class="comments">{body}</div>', f'<div class="ad">{body}</div>', f"<aside>{body}</aside>"]:
        assert html_text.main_text(f"<body>{longer}<article><h1>Boats</h1><p>It rained.</p></article></body>") == "Boats\nIt rained."


@pytest.mark.parametrize("outer", ["article", "div"])
def test_main_text_in_several_containers(outer):
    menu = "<div>" + "".join(f"<p><a href=/{i}>Some other story {i}</a></p>" for i in range(9)) + "</div>"
    (one, ones), (two, twos), (short, shorts) = paragraphs("a", 10), paragraphs("b", 8), paragraphs("c", 4, 90)
    (items, lines), (few, fews) = paragraphs("d", 20, 100, "li"), paragraphs("e", 3)
    for inner, expected in [
        (f"<section>{one}</section><section>{two}</section>", ones + twos),
        (f"<div>{one}</div><div>{two}</div>", ones + twos),
        (f"<section>{one}</section><section>{short}</section>", ones + shorts),
        (f"{few}<ul>{items}</ul>", fews + lines),
        (f"<div>{one}</div><ul>{items}</ul>", ones + lines),
        (f"<h1>Boats</h1><div><div>{one}</div></div>", ["Boats", *ones]),
    ]:
        assert html_text.main_text(f"<body>{menu}<{outer}>{inner}</{outer}>{menu}</body>").split("\n") == expected


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + PASSAGE * 3
    pages = [(4, "http://a.example/ü x", long), (2, None, long), (9, "u", long), (1, "u", "tiny"), (3, "u", "tiny"), (5, "u", None)]
    folder = write(tmp_path / "pages", pages=spark.createDataFrame(pages, "page_id long, url string, html string"))
    index = warc.write_archives(warc.with_revisits(spark.read.parquet(f"{folder}/pages.parquet")), f"{tmp_path}/archives")
    found = {r.page_id: r for r in warc.read_records(index, f"{tmp_path}/archives").collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        first = 2 if html == long and page != 2 else None
        r = found[page]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), hashlib.sha256(payload).hexdigest(), first)
        assert r.record_type == ("revisit" if first else "response")
        assert r.payload == (None if first else payload)
    for file in Path(f"{tmp_path}/archives").glob("*.zst"):
        data = file.read_bytes()
        table = warc.seek_table(data)
        assert sum(packed for packed, _ in table) + 8 + 8 * len(table) + 9 == os.path.getsize(file)
