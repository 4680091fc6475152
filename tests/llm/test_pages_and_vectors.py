"""Page, archive, licence, token and vector operators on small made-up rows."""

import base64
import hashlib
import os
import struct

import numpy as np
import pytest
import sentencepiece
import zstandard

from foyer.llm import hilbert_neighbours, labelled_pages, licenses, page_text, sentencepiece_bpe, warc

ARTICLE = "<article><h1>A &amp; B</h1><p>First  <b>bold</b>\n text.<br>More of it here.</p></article>"


def pages(spark, htmls):
    return spark.createDataFrame([(i, f"http://x/{i} a", h, "z") for i, h in enumerate(htmls)],
                                 "page_id long, url string, html string, payload string")


def test_main_text(spark):
    around = "<html><body><nav><ul><li><a href=/>Home</a></li></ul></nav>{}<footer>&copy; Us</footer></body></html>"
    got = page_text.extract_text(pages(spark, [around.format(ARTICLE), None, "", "<script>var a='<p>x</p>'</script>"]))
    assert [r.text for r in got.orderBy("page_id").collect()] == ["A & B First bold text. More of it here.", "", "", ""]


@pytest.mark.parametrize("start", ["<body>", "", "<noscript><p>Off</p></noscript><body>"])
def test_a_head_without_end_tag_ends_where_the_body_starts(start):
    head = "<html><head><meta charset=utf-8><title>Tab</title><style>p {}</style>"
    assert [b.text for b in page_text.page_blocks(f"{head}{start}<p>One<p>Two")] == ["One", "Two"]
    assert [b.text for b in page_text.page_blocks(f"{head}Bare <b>text</b>")] == ["Bare text"]


def test_a_closed_drawing_hides_nothing():
    html = '<div><svg class="i"/><p>One</p><p>Two <math/> three</p><svg><path/><text>No</text></svg><p>Four</p></div>'
    assert [b.text for b in page_text.page_blocks(html)] == ["One", "Two", "three", "Four"]


def test_page_labels_on_unseen_layouts():
    wrong = total = 0
    for html, labels in labelled_pages.labelled_pages(60, seed=77):
        found = page_text.default_field().labels(page_text.page_blocks(html))
        wrong, total = wrong + sum(a != b for a, b in zip(found, labels, strict=True)), total + len(labels)
    assert wrong < 0.05 * total


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 300_000
    htmls = ["a" * 200, None, "", "a" * 200, "short", "short", big, "a" * 200]
    rows = warc.archive_pages(pages(spark, htmls), os.fspath(tmp_path / "archives")).collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == len(htmls)
    for i, html in enumerate(htmls):
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[i].refers_to == (0 if i in (3, 7) else None)
        assert got[i].payload == (None if i in (3, 7) else payload)


def test_damaged_records_are_refused():
    digest = hashlib.sha256(b"body").hexdigest()
    record = warc.write_record(1, "http://x", digest, None, 4, b"body")
    assert warc.read_record(record)["payload"] == b"body"
    for broken in (record[:-1], record.replace(b"body", b"b0dy"), record.replace(b"WARC-Date", b"Other")):
        with pytest.raises(ValueError):
            warc.read_record(broken)


def test_archives_of_other_tools_are_read():
    # Made-up records in the forms that crawlers write.
    http, body = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", b"<p>Hello</p>"
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()

    def record(content, *more, kind="response"):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1-2>", "WARC-Date: 2024-01-01T00:00:00Z",
                 *more, f"Content-Length: {len(content)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + content + b"\r\n\r\n"

    records = [record(b"software: x", "Content-Type: application/warc-fields", kind="warcinfo"),
               record(http + body, "Content-Type: application/http;\r\n msgtype=response", f"WARC-Payload-Digest: sha1:{sha1}"),
               record(body, f"WARC-Block-Digest: md5:{hashlib.md5(body).hexdigest()}", "WARC-Payload-Digest: other:1"),
               record(http, "Content-Type: application/http", f"WARC-Payload-Digest: sha1:{sha1}", kind="revisit")]
    words = b"HTTP/1.1 200 OK WARC-Type: response <p>" * 3
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words))
    for stored in (words, zstandard.ZstdCompressor().compress(words)):
        archive = struct.pack("<II", warc.DICTIONARY_MAGIC, len(stored)) + stored + b"".join(map(packer.compress, records))
        got = [(r["record_type"], r["payload"], r["page_id"], r["record_id"]) for r in warc.read_archive(archive)]
        assert got == [("warcinfo", b"software: x", None, "urn:uuid:1-2"), ("response", body, None, "urn:uuid:1-2"),
                       ("response", body, None, "urn:uuid:1-2"), ("revisit", None, None, "urn:uuid:1-2")]
    with pytest.raises(ValueError):
        warc.read_record(records[1].replace(b"Hello", b"Hallo"))


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/COPYING", "text\n"
             "Licensed under the Apache License, Version 2.0."), ("a/b/c/y.py", None), ("z.py", "the of and"),
             ("a/b/w.py", "Licensed under CC BY-NC 4.0."), (None, "Released under the MIT License.")]
    rows = spark.createDataFrame([(p, t, 1) for p, t in files], "path string, text string, line int")
    got = {r.path: (r.license, r.inherited_from) for r in licenses.scan_licenses(rows).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a"), "a/b/c/COPYING": ("Apache-2.0", None),
                   "a/b/c/y.py": ("Apache-2.0", "a/b/c"), "z.py": (None, None), "a/b/w.py": ("CC-BY-NC-4.0", None),
                   None: (None, None)}


def test_whole_texts_and_headers_name_their_licence(spark):
    texts = dict(licenses.license_texts())
    gnu = dict(licenses.HEADERS)["GPL-3.0"].replace(". ", ".\n#\n# ").replace(", ", ",\n# ")
    mit = texts["MIT"].split("\n\n")[0]
    files = {f"{name}/COPYING": (name, text) for name, text in texts.items()} | {
        "GPL-3.0/inner.c": ("GPL-3.0", "int x;"),
        "a.py": ("GPL-3.0", f"#!/usr/bin/python\n# a.py - made-up tool\n# Copyright (C) 2020 A. Name\n#\n# {gnu}\nimport os\n"),
        "b.c": ("BSD-3-Clause", f"/*\n * Copyright (c) 2001 A. Name\n *\n{texts['BSD-3-Clause']}*/\nint main() {{}}\n"),
        "c.txt": ("MIT", "Some words.\n\n" + " ".join(mit.split()) + "\n\nMore words."),
        "d.rs": ("MIT OR Apache-2.0", "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}"),
        "f/LICENSE": (None, "слово\n" * 20_000),
        "e.py": (None, "# Reads the table\nimport os")}
    rows = spark.createDataFrame([(path, text) for path, (_, text) in files.items()], "path string, text string")
    got = {r.path: r.license for r in licenses.scan_licenses(rows).collect()}
    assert got == {path: name for path, (name, _) in files.items()}


def test_encoding_equals_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", None, "a  b", "   lead and trail  ", "tabs\tand\nlines", "▁x ▁", "ｆｕｌｌ é ﬁ \x00",
             "</s> <s>", "aaaaaaaaaaaaaaaaaaaaaaa" * 9, " ", "word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in sentencepiece_bpe.encode_documents(docs, model).collect():
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert (row.ids, row.decoded) == (ids, library.decode(ids))


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = np.argsort(hilbert_neighbours.hilbert_index(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16))
    vectors[50:80] = vectors[0]  # equal vectors
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), *odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = hilbert_neighbours.nearest_neighbours(table, table.filter("vec_id % 100 = 0")).toPandas()
    hits = 0
    for query in range(0, 1500, 100):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        hits += len({*np.lexsort((np.arange(1500), away))[:10]} & {*got[got.query_id == query].vec_id})
    assert hits >= 0.9 * 150 and got.vec_id.max() < 2000
    assert list(got[got.query_id == 0].sort_values("rank").vec_id) == list(range(50, 60))
    few = table.filter("vec_id < 3 OR vec_id >= 2000")
    assert hilbert_neighbours.nearest_neighbours(few, few.filter("vec_id = 0")).count() == 2
    assert hilbert_neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
