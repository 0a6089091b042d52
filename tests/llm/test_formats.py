"""Tokens, archives, chats and vectors: round trips and brute force. All content is made up."""

import gzip
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from refsync.llm import chat, components, tokens, vectors, warc


def test_tokens_equal_the_tokenizer_library(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "Hello  world \n\n we'll", "a" * 3001, "naïve 日本語 ١٢\x85 x ", "!<|endoftext|> y<|endoftext|>", "\x00\x1f"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spec = tokens.read_tokenizer()
    got = tokens.decode_ids(tokens.encode_texts(rows, spec), spec).collect()
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text, add_special_tokens=False).ids and r["text"] == text


def test_archives_give_payloads_back_in_chunks(spark):
    big = "é" * warc.CHUNK + "end"
    pages = [(1, "http://a/ b\r\nX: y", big), (2, None, big), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", big)]
    chunks = warc.read_archives(warc.write_archives(warc.plan_records(spark.createDataFrame(pages, "page_id long, url string, html string"), "page_id", "url", "html")))
    rows = chunks.collect()
    data = b"".join(bytes(r["data"]) for r in sorted((r for r in rows if r["key"] == "1"), key=lambda r: r["chunk"]))
    assert data == big.encode() and max(len(r["data"] or b"") for r in rows) == warc.CHUNK
    last = {r["key"]: r for r in rows if r["last"]}
    for key, _, html in pages:
        row, payload = last[None if key is None else str(key)], (html or "").encode()
        assert (row["bytes"], row["digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row["refers_to"] == ("1" if html == big and key != 1 else None)
        assert row["record_type"] == ("revisit" if row["refers_to"] else "response")


def test_archives_of_other_writers(spark, tmp_path):
    # Records made up for the test, in the forms that crawlers write.
    def record(kind, name, block, **more):
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{name}>", "Content-Length": len(block), **{k.replace("_", "-"): v for k, v in more.items()}}
        return gzip.compress(b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n")

    http = {"Content_Type": "application/http; msgtype=response"}
    (tmp_path / "a.warc.gz").write_bytes(b"".join([
        record("warcinfo", "i", b"software: x\r\n", Content_Type="application/warc-fields"),
        record("request", "q", b"GET / HTTP/1.1\r\n\r\n", Content_Type="application/http; msgtype=request"),
        record("response", "r", b"HTTP/1.1 200 OK\r\nX-Name: caf\xe9\r\n\r\nbody\r\n\r\n", **http),
        record("revisit", "v", b"HTTP/1.1 304 Not Modified\r\nServer: x\r\n\r\n", WARC_Refers_To="<urn:uuid:r>", WARC_Payload_Digest="sha1:ABC", **http),
        record("revisit", "e", b""), record("resource", "f", b"a: b\r\n\r\nc", Content_Type="text/plain"),
    ]))
    rows = warc.read_archives(spark.createDataFrame([(str(tmp_path / "a.warc.gz"),)], "path string")).collect()
    got = {r["key"]: (r["record_type"], r["data"] and bytes(r["data"]), r["bytes"], r["refers_to"]) for r in rows}
    assert got == {
        "urn:uuid:r": ("response", b"body\r\n\r\n", 8, None), "urn:uuid:v": ("revisit", None, None, "urn:uuid:r"),
        "urn:uuid:e": ("revisit", None, None, None), "urn:uuid:f": ("resource", b"a: b\r\n\r\nc", 9, None),
    }
    assert {r["key"]: r["digest"] for r in rows if r["record_type"] == "revisit"} == {"urn:uuid:v": "sha1:ABC", "urn:uuid:e": None}


def test_text_keys_come_back_and_no_pages_give_none(spark):
    back = lambda rows: warc.read_archives(warc.write_archives(warc.plan_records(spark.createDataFrame(rows, "k string, url string, html string"), "k", "url", "html")))
    page = "<p>made up</p>" * 10
    assert {(r["key"], r["refers_to"]) for r in back([("a b/c", "u", page), ("é%20", "u", page)]).collect()} == {("a b/c", None), ("é%20", "a b/c")}
    assert back([]).count() == 0


def test_chats_read_back(spark):
    tricky = r"\### user: </turn> </part> ##\\ <\/"
    turns = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (1, 2, "assistant", None), (2, 0, None, "x"), (2, None, "a: b", "#"), (3, 0, "assistant", ""), (3, 0, "assistant", "")]
    f = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r["conv_id"]: r for r in f.select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    plain = lambda k: [(t["role"], t["text"]) for t in rows[k]["t"]]
    assert plain(1) == [("user", tricky), ("assistant", tricky), ("assistant", "")] and rows[1]["loss"] == tricky
    assert plain(2) == [("a: b", "#"), ("", "x")] and plain(3) == [("assistant", "")] * 2


def test_vectors_match_all_pairs(spark):
    random = np.random.default_rng(3)
    base = random.standard_normal((300, 16))
    near = base[:60] + 0.05 * random.standard_normal((60, 16))
    crowd = base[0] + 0.03 * random.standard_normal((80, 16))
    rows = [list(map(float, v)) for v in (*base, *near, *crowd, base[5], 2 * base[6])]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    unit = np.array(rows[:442])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    for _ in range(20):
        for i in range(442):
            root[i] = min([root[i], *root[:442][linked[i]]])
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(table).collect()}
    assert got == {i: (int(linked[i].sum()) if i < 442 else 0, root[i]) for i in range(len(rows))}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    got = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
