"""Operators over whole tables against plain Python, and held-out accuracy of the learnt ones."""

import base64
import gzip
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidepool.llm import simhash_groups, url_filter, warc, winnowing
from tidepool.llm.links import components


def plain_simhash(text):
    w = [x for x in re.split("[ \t\n\x0b\x0c\r]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if x]
    shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups_of(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("leaf", [40, 5000, 1 << 20])
def test_vantage_trees_miss_no_group(spark, monkeypatch, leaf):
    pick = random.Random(3)
    centres = [pick.getrandbits(64) for _ in range(40)] + [0, 2 ** 64 - 1]
    values = {c ^ sum(1 << pick.randrange(64) for _ in range(pick.randrange(6))) & (2 ** 64 - 1) for c in centres for _ in range(12)}
    array = np.array(sorted(values), dtype=np.uint64)
    near = np.argwhere(np.triu(np.bitwise_count(array[:, None] ^ array[None, :]) <= 3, 1))
    want = groups_of([tuple(x) for x in near], range(len(array)))
    monkeypatch.setattr(simhash_groups, "LEAF_CELLS", leaf)
    place = {int(x): i for i, x in enumerate(array)}
    found = [x for pair in simhash_groups.near_links(array, array[:0], 3) for x in pair.T]
    assert groups_of([(place[int(a)], place[int(b)]) for a, b in found], range(len(array))) == want
    prints = spark.createDataFrame([(int(x),) for x in array.view(np.int64)], "fingerprint long")
    found = simhash_groups.fingerprint_links(prints).collect()
    assert groups_of([(place[a % 2 ** 64], place[b % 2 ** 64]) for a, b in found], range(len(array))) == want


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 101), (5, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 0), 101: 100, 103: 100}


def test_winnowing_guarantee(spark):
    pick = random.Random(1)
    shared = [f"s{i}" for i in range(winnowing.GRAM + winnowing.WINDOW - 1)]
    other = lambda: [f"w{pick.randrange(10 ** 6)}" for _ in range(pick.randrange(30))]
    pairs = [(" ".join(other() + shared + other()), " ".join(other() + shared + other())) for _ in range(60)]
    both = winnowing.add_fingerprint(winnowing.add_fingerprint(spark.createDataFrame(pairs, "a string, b string"), "x", F.col("a")), "y", F.col("b"))
    assert all(set(r.x) & set(r.y) for r in both.collect())


def test_archives(spark, tmp_path):
    page = "<p>made up é</p>" * 90
    pages = [(1, "http://a/x", page), (2, None, page), (3, "http://a/\r\nb", page + "!"), (4, "http://b", "short"), (5, "http://c", "short"), (None, "http://d", None), (7, "http://e", page)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    back = warc.read_warc(warc.write_warc(df, str(tmp_path)), str(tmp_path)).collect()
    got = {r.page_id: r for r in back}
    assert len(back) == len(pages) and all(r.valid for r in back)
    for i, url, html in pages:
        body, r = (html or "").encode(), got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 7) if i in (1, 2) else ("response", None))
        assert r.payload == (None if i in (1, 2) else body) and "\n" not in (r.url or "")
    with pytest.raises(ValueError):
        warc.parse(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n")
    assert warc.read_warc(warc.write_warc(df.limit(0), str(tmp_path)), str(tmp_path)).count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    body, web = b"<p>made up</p>", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    base32 = base64.b32encode(hashlib.sha1(body).digest()).decode()
    kinds = [  # made-up records: type, content type, more headers, block
        ("warcinfo", "application/warc-fields", "", b"software: made up\r\n"),
        ("request", "application/http; msgtype=request", "", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        ("response", "application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{base32}\r\n", web + body),
        ("response", "application/http", f"warc-payload-digest:sha256:{hashlib.sha256(body).hexdigest()}\r\n", web + body),
        ("response", "application/http", f"WARC-Payload-Digest: sha1:{base32}\r\n", web + body + b"!"),
        ("revisit", "application/http", f"WARC-Payload-Digest: sha1:{base32}\r\nWARC-Refers-To: <urn:uuid:2>\r\n", web),
        ("resource", "text/html", "WARC-Target-URI: http://a/\r\n long\r\n", body)]
    with open(tmp_path / "other.warc.gz", "wb") as out:
        for i, (kind, content, more, block) in enumerate(kinds):
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nContent-Type: {content}\r\n{more}Content-Length: {len(block)}\r\n\r\n"
            out.write(gzip.compress(head.encode() + block + b"\r\n\r\n"))
    rows = warc.read_warc(spark.createDataFrame([(str(tmp_path / "other.warc.gz"),)], "path string"), str(tmp_path)).collect()
    assert [r.record_type for r in rows] == [k[0] for k in kinds] and all(r.page_id is None for r in rows)
    assert [r.valid for r in rows] == [True, True, True, True, False, True, True]
    assert [r.payload for r in rows] == [kinds[0][3], b"", body, body, body + b"!", None, body]
    assert [r.payload_digest for r in rows][2:6:3] == [hashlib.sha1(body).hexdigest()] * 2
    assert (rows[5].refers_to_record, rows[5].payload_bytes, rows[6].url) == ("<urn:uuid:2>", None, "http://a/ long")


def test_urls(spark):
    urls = [None, "no scheme", "http://Example.com/en/1", "https://www.example.com/en/1", "http://a.net/es/1?x=1", "http://net/fr/", "http://x.org?u=://com/"]
    urls += [f"http://site{i % 9}.example.org/de/{i}" for i in range(80)] + [f"http://best-casino{i % 3}.example.org/de/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("label", F.lit("x"))
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(7)] == [
        ("", "", None), ("", "", None), ("example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/1", "www.example.com/en/"),
        ("a.net", "/es/1", "net/es/"), ("net", "/fr/", "net/fr/"), ("x.org", "", None)]
    assert [got[i].verdict for i in range(2, 6)] == ["block", "allow", "block", "block"]
    assert sum((got[i].verdict == "block") == ("casino" in urls[i]) for i in range(7, len(urls))) >= 105
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_repeated_urls_count_once_in_training(spark):
    urls = [f"http://site{i}.example.org/de/{i}" for i in range(30)] + [f"http://casino-{'x' * 30}{i}.example.org/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.substring_index("url", "/", 3))
    pages = pages.select("url", F.substring_index("host", "/", -1).alias("host"), F.lit("/").alias("path"), F.col("url").contains("casino").cast("int").alias("label"))
    often = pages.crossJoin(spark.range(100)).drop("id")
    blocked = {r.url: r.blocked >= 0.5 for r in url_filter.blocked_probability(often, rows=60).collect()}
    assert blocked == {url: "casino" in url for url in urls}


def test_verdicts_on_sites_without_labels(spark):
    """Made-up sites, a third of them unwanted: those hidden from training are told by the look of their URLs."""
    pick, urls = random.Random(2), []
    for site in range(90):
        bad = site % 3 == 0
        for page in range(12):
            tail = f"{pick.randrange(10 ** 9)}/{pick.randrange(10 ** 6)}?ref={pick.randrange(99999)}&go=1" if bad and page % 6 else f"news/item-{page}"
            urls.append((f"http://{'casino' if bad else 'garden'}{site}.example.org/{tail}", site, int(bad)))
    pages = spark.createDataFrame(urls, "url string, site_number int, truth int").withColumns({
        "host": F.split_part("url", F.lit("/"), F.lit(3)), "path": F.regexp_extract("url", r"org([^?]*)", 1),
        "label": F.when(F.col("site_number") % 5 != 0, F.col("truth"))})
    hidden = url_filter.blocked_probability(pages).where("label is null").collect()
    right = sum((r.blocked >= 0.5) == bool(r.truth) for r in hidden)
    always_allowed = sum(not r.truth for r in hidden)
    assert len(hidden) == 216 and right > always_allowed + 30


def test_own_site_stays_out_of_its_suffix_share(spark):
    urls = [("http://a.org/", "a.org", 1)] * 50 + [("http://b.net/", "b.net", 0)] * 50 + [("http://c.com/", "c.com", None)]
    shares = url_filter._add_suffix_share(url_filter.add_lexical_features(spark.createDataFrame(urls, "url string, host string, label int").withColumn("path", F.lit("/"))), 0.5)
    assert {r.suffix_blocked for r in shares.collect()} == {0.5} and shares.count() == 101
