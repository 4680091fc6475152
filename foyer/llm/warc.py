"""WARC archives compressed with Zstandard: one frame per record, one dictionary per archive.

An archive starts with a skippable frame that holds the dictionary. Every
record is a frame of its own, compressed with it. Spark's text writer stores the
frames as they are and puts an empty skippable frame where a line would end, so
archives can go to any file system that Spark writes to, and a failed task
leaves none behind.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foyer.llm.common import written

DICTIONARY_MAGIC = 0x184D2A5D  # skippable frame that holds the dictionary
FRAME_END = "P*M\x18\0\0\0\0"  # a skippable frame without content
SMALL_PAYLOAD = 100  # bytes; a shorter payload is always stored in full
SAMPLE_PAGES = 400  # payloads from which the dictionary is made, at most
DICTIONARY_BYTES = 32 << 10
STEP = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary, record_id string")


def mark_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  smallest: int = SMALL_PAYLOAD) -> DataFrame:
    """Add what each page's record will say: its payload's digest and length, and the page it revisits.

    Of equal payloads of at least ``smallest`` bytes, the page with the smallest
    id is stored in full; the others refer to it.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "utf-8")
    facts = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = facts.filter(F.length("payload") >= smallest).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages")).filter("pages > 1").drop("pages")
    refers = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    return facts.join(first, "digest", "left").select(
        "page_id", "url", "digest", refers.alias("refers_to"), F.length("payload").cast("long").alias("payload_bytes"),
        F.when(refers.isNull(), F.col("payload")).alias("payload"))


def _base32(digest: str) -> str:
    return base64.b32encode(bytes.fromhex(digest)).decode()


def write_record(page_id: int | None, url: str | None, digest: str, refers_to: int | None, n_bytes: int,
                 payload: bytes | None) -> bytes:
    """One record: version line, headers, empty line, payload, two line ends."""
    body = payload if refers_to is None else b""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha256:{_base32(digest)}", f"X-Payload-Length: {n_bytes}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: text/html", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n" + body + b"\r\n\r\n"


def _headers(lines: list[str]) -> dict[str, str]:
    """Header names in lower case with their values; a line that starts with white space goes on with the one before."""
    found, name = {}, None
    for line in lines:
        if line[:1] in (" ", "\t") and name:
            found[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"not a WARC header: {line[:80]!r}")
        name = name.strip().lower()
        found[name] = value.strip()
    return found


def _declared(digest: str | None) -> tuple[str, bytes] | None:
    """Algorithm and bytes of a digest header, in base 32 or hex; None for one that can't be checked."""
    kind, _, text = (digest or "").partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return None
    size = hashlib.new(kind).digest_size
    if len(text) == 2 * size:
        return kind, bytes.fromhex(text)
    return kind, base64.b32decode(text.upper() + "=" * (-len(text) % 8))


def _check(digest: str | None, content: bytes, what: str) -> None:
    declared = _declared(digest)
    if declared and hashlib.new(declared[0], content).digest() != declared[1]:
        raise ValueError(f"{what} does not match its digest")


def read_record(record: bytes) -> dict:
    """Parse one record; raise ValueError if a header, a length or a digest is wrong.

    Digests are optional and may use any usual algorithm. The payload of a stored HTTP
    response is what follows its own headers. ``payload_digest`` is the payload's SHA-256;
    for a revisit it is the declared one, if that is a SHA-256.
    """
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    headers = _headers(lines)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"a record lacks {sorted(missing)}")
    length, name = int(headers["content-length"]), headers["warc-record-id"]
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"a record holds {len(rest) - 4} bytes and declares {length}")
    body = payload = rest[:length]
    _check(headers.get("warc-block-digest"), body, f"the block of {name}")
    chunked = False
    if headers.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = body.partition(b"\r\n\r\n")
        chunked = b"transfer-encoding:" in http.lower()
    revisit = headers["warc-type"] == "revisit"
    digest = hashlib.sha256(payload).hexdigest()
    if revisit:
        declared = _declared(headers.get("warc-payload-digest"))
        digest = declared[1].hex() if declared and declared[0] == "sha256" else None
    elif not chunked and "warc-truncated" not in headers:  # else tools differ in what the digest covers
        _check(headers.get("warc-payload-digest"), payload, f"the payload of {name}")

    def page(header: str) -> int | None:
        number = re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(header, ""))
        return int(number[1]) if number else None

    return {"page_id": page("warc-record-id"), "url": headers.get("warc-target-uri"),
            "record_type": headers["warc-type"], "refers_to": page("warc-refers-to"), "payload_digest": digest,
            "payload_bytes": int(headers.get("x-payload-length", len(payload))),
            "payload": None if revisit else payload, "record_id": name.strip("<>")}


def read_archive(content: bytes) -> Iterator[dict]:
    """Records of one archive, decoded frame by frame with the dictionary of its leading frame."""
    view, at, dictionary = memoryview(content), 0, None
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError("the archive ends inside a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(view):
                raise ValueError("the archive ends inside a skippable frame")
            if at == 0 and magic == DICTIONARY_MAGIC:
                known = bytes(view[8:8 + size])
                if known.startswith(zstandard.FRAME_HEADER):  # the dictionary may be compressed itself
                    known = zstandard.ZstdDecompressor().decompressobj().decompress(known)
                dictionary = zstandard.ZstdCompressionDict(known)
            at += 8 + size
            continue
        frame, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            chunk = view[at:at + STEP]
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield read_record(b"".join(parts))


def make_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from sample payloads; their joined beginnings where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(x[:1000] for x in samples)[-DICTIONARY_BYTES:]


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write marked pages (see ``mark_revisits``) into a new folder, one archive for each partition.

    The dictionary is made from at most ``SAMPLE_PAGES`` payloads. It affects
    only the archives' size.
    """
    sample = pages.filter("payload_bytes >= 100 AND payload IS NOT NULL").select(
        F.substring("payload", 1, 20_000).alias("payload")).limit(SAMPLE_PAGES)
    dictionary = make_dictionary([bytes(r.payload) for r in sample.collect()])

    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(dict_data=known)
        begun = False
        for batch in batches:
            made = [] if begun else [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
            begun = True
            refers = batch["refers_to"].astype("Int64")
            for page_id, url, digest, back, size, payload in zip(
                    batch["page_id"].astype("Int64"), batch["url"], batch["digest"], refers, batch["payload_bytes"],
                    batch["payload"], strict=True):
                made.append(packer.compress(write_record(
                    None if pd.isna(page_id) else int(page_id), url, digest, None if pd.isna(back) else int(back),
                    int(size), None if payload is None else bytes(payload))))
            yield pd.DataFrame({"frame": made})

    pages.mapInPandas(frames, "frame binary").select(F.col("frame").cast("string").alias("value")).write.option(
        "lineSep", FRAME_END).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, whoever wrote them, with its payload (null for revisits).

    ``page_id`` and ``refers_to`` are known for records that ``write_archives`` wrote; ``record_id`` always is.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in read_archive(bytes(content)):
                    rows.append(record)
                    if len(rows) == 500:
                        yield _frame(rows, columns)
                        rows = []
                if rows:
                    yield _frame(rows, columns)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInPandas(records, RECORD_SCHEMA)


def _frame(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Archive every page in ``folder`` and return the records as read back from there.

    Null html counts as an empty payload. Control characters and blanks in a URL
    are percent-encoded; a null URL stays null. Rows that repeat a page id each get
    a record; of equal payloads, rows with the smallest id are all stored in full.
    An empty table gives no record.
    """
    marked = written(mark_revisits(pages, id_col, url_col, html_col), "warc-pages")
    write_archives(marked, folder)
    return read_archives(pages.sparkSession, folder)
