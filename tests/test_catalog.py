"""Sitemap jobs against an XML parser, page jobs on made-up pages whose items and
images are written beside them, and what must hold over the stored tables."""

from __future__ import annotations

import contextlib
import json
import tempfile
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from shopflow import jobs


NS = "{http://www.sitemaps.org/schemas/sitemap/0.9}"


def _locs(xml):
    """The root's name and the locations that are complete before any fault."""
    parser = ET.XMLPullParser(events=("start", "end"))
    found, open_tags = [], []
    root = None
    with contextlib.suppress(ET.ParseError):
        parser.feed(xml)
        for event, element in parser.read_events():
            tag = element.tag.replace(NS, "")
            root = root or tag
            if event == "start":
                open_tags.append(tag)
            elif open_tags.pop() == "loc" and len(open_tags) == 2 and open_tags[1] in ("url", "sitemap"):
                found.append((element.text or "").strip())
    return root, found


def _rows(spark, tables_dir, name):
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").collect()


def _product_urls(sitemaps):
    docs = _documents(sitemaps)
    out = []
    for url, (root, locs) in sorted(docs.items()):
        if root != "sitemapindex":
            continue
        providers = [loc for loc in locs if "product_provider" in loc]
        for ppos, loc in enumerate(providers, 1):
            for pos, page in enumerate(docs.get(loc, (None, []))[1], 1):
                out.append((url, ppos, pos, page))
    return out


def _documents(sitemaps):
    docs = {}
    distinct = {(r.url, r.xml): r for r in sitemaps if r.xml is not None}
    for r in (distinct[key] for key in sorted(distinct)):
        root, found = _locs(r.xml)
        before = docs.get(r.url, (root, []))
        docs[r.url] = (root, before[1] + found)
    return docs


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_sitemaps(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    sitemaps = _rows(spark, tables_dir, "sitemaps")
    docs = _documents(sitemaps)
    want = Counter((url, i, loc) for url, (_, locs) in docs.items() for i, loc in enumerate(locs, 1))
    got = Counter(tuple(r) for r in jobs.sitemap_locations(spark, tables_dir).collect())
    assert got == want
    urls = _product_urls(sitemaps)
    assert [tuple(r) for r in jobs.product_urls(spark, tables_dir).collect()] == urls
    ledger = {r.url.strip() for r in _rows(spark, tables_dir, "crawl_ledger")}
    frontier = [u for u in urls if u[3] not in ledger]
    assert [tuple(r) for r in jobs.crawl_frontier(spark, tables_dir).collect()] == frontier
    assert [tuple(r) for r in jobs.crawl_frontier(spark, tables_dir, start_index=3).collect()] == frontier[3:]


def _script(kind, body):
    return f'<script type="{kind}">{body}</script>'


def _layer(*items):
    """A made-up data-layer script."""
    data = [{"ecommerce": {"items": list(items)}}]
    return _script("text/x-magento-init", json.dumps({"*": {"enhancedDataLayer": {"data": data}}}, ensure_ascii=False))


def _images(image):
    """Made-up structured data with images in the third script."""
    return _script("application/ld+json", "{}") * 2 + _script("application/ld+json", json.dumps({"image": image}))


RING = {"item_id": "1", "item_name": "Ring"}
SCRIPT_IN_TEXT = {"item_id": "2", "item_name": "Ring <!-- x --> gold <b>"}

# Made-up pages with their items and images; None where the third script is missing.
PAGES = {
    _layer(RING) + _images(["a", "b", "a"]): ([RING], ["a", "b", "a"]),
    _layer(SCRIPT_IN_TEXT) + _images("a<!--"): ([SCRIPT_IN_TEXT], ["a<!--"]),
    _layer(RING) + "<!--" + _layer({"item_id": "9"}) + "-->" + _images([]): ([RING], []),
    "<!-- <script> -->" + _layer(RING) + "<!-- </script> -->" + _images(["a"]): ([RING], ["a"]),
    _script("text/javascript", "document.write('<!--')") + _layer(RING) + _images(["a"]): ([RING], ["a"]),
    '<p title="a > <!-- b">' + _layer(RING) + "<p title='<script>'>" + _images(["a"]): ([RING], ["a"]),
    "<title><!-- </title><style>/* <script> */</style>" + _layer(RING) + _images(["a"]): ([RING], ["a"]),
    _layer(RING).replace('type="text/x-magento-init"', "async TYPE = text/x-magento-init id='>'") + _images(["a"]): ([RING], ["a"]),
    _layer(RING).replace(" type", " data-type") + _images(["a"]): ([], ["a"]),
    _layer(RING) + _layer() + _images(["a"]): ([], ["a"]),
    _layer(RING) + _layer(RING, SCRIPT_IN_TEXT) + _images({"url": "a"}): ([RING, SCRIPT_IN_TEXT], []),
    _layer(RING) + _script("text/x-magento-init", '{"*": {"enhancedDataLayer": {"data": []}}}') + _images(["a"]): ([RING], ["a"]),
    _layer(RING) + _script("text/x-magento-init", '{"*": {"enhancedDataLayer": {"data": [{}]') + _images(["a"]): ([RING], ["a"]),
    _layer(RING) + _images(["a"]).replace("[", "\r\n["): ([RING], ["a"]),
    _layer(RING) + _images(["a"]).replace("]", ""): ([RING], []),
    _layer(RING) + _script("application/ld+json", "{}") * 2: ([RING], None),
    _layer(RING) + "<!-- " + _images(["a"]): ([RING], None),
    "<script " * 20_000 + "<p a='b' " + "c='d' " * 20_000 + ">" + _layer(RING): ([], None),
    "no markup": ([], None),
    "": ([], None),
}


def test_pages_are_scanned_once(spark, sf001):
    plan = jobs.image_manifest(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stored_pages(spark, tables, request):
    """What the catalog jobs return of stored pages fits together."""
    tables_dir = request.getfixturevalue(tables)
    pages = spark.read.parquet(f"{tables_dir}/product_pages.parquet")
    items = Counter((r.url, r["items"][0]["item_id"] if r["items"] else "unknown_product")
                    for r in jobs.extract_product_items(spark, tables_dir).collect() if not r["items"] or "item_id" in r["items"][0])
    images = defaultdict(list)  # a URL may be fetched more than once
    for r in jobs.extract_image_urls(spark, tables_dir).collect():
        images[r.url].append(r.image_urls)
    assert sum(items.values()) > len(images) / 2 and len(images) > pages.select("url").distinct().count() / 2
    ok = {r.image_url for r in _rows(spark, tables_dir, "image_fetches") if r.ok}
    manifest = jobs.image_manifest(spark, tables_dir).collect()
    assert manifest
    for r in manifest:
        assert any(found[r.pos - 1:r.pos] == [r.image_url] for found in images[r.url]) and r.image_url in ok
        assert r.path == f"downloaded_images/{r.product_id}_{r.pos}.jpg" and items[r.url, r.product_id]
    records = jobs.product_records(spark, tables_dir).collect()
    completed = Counter((r.url, r.product_id) for r in records)
    assert completed <= items and {url for url, _ in completed} == {url for url, _ in items if images[url]}
    rows = jobs.flatten_catalog(spark, tables_dir)
    assert rows.count() == sum(len(r.extracted_data) for r in records)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_ledger_laws(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    old = _rows(spark, tables_dir, "crawl_ledger")
    frontier = [tuple(r) for r in jobs.crawl_frontier(spark, tables_dir).collect()]
    done = {r.url for r in jobs.product_records(spark, tables_dir).collect()}
    ledger = Counter(r.url for r in jobs.update_ledger(spark, tables_dir).collect())
    want = Counter(r.url for r in old) + Counter(u[3] for u in frontier if u[3] in done)
    assert ledger == want
    resumed = [tuple(r) for r in jobs.resume_crawl_frontier(spark, tables_dir).collect()]
    assert resumed == [u for u in frontier if u[3] not in done]
    assert not {u[3] for u in resumed} & done


# Made-up sitemaps, most of them faulty, and the locations to read from them.
SITEMAPS = {
    "<urlset><url><loc>a</loc></url><url><loc>b</url><url><loc>c</loc></url></urlset>": ["a"],
    "<urlset><!-- <url><loc>a</loc></url> --><url><loc>b</loc></url></urlset>": ["b"],
    "<urlset><url><loc> caf&#233;?a=1&amp;b=&#x32; </loc></url></urlset>": ["caf\u00e9?a=1&b=2"],
    "<urlset><url><loc><![CDATA[a&b]]></loc></url></urlset>": ["a&b"],
    "<urlset><url><loc >a</loc ></url><url><image:loc>b</image:loc></url></urlset>": ["a"],
    "<urlset><url><x><loc>a</loc></x></url><loc>b</loc></urlset>": [],
    "<urlset><url><loc>a</loc></url><url><loc>b": ["a"],
    "<html><url><loc>a</loc></url></html>": [],
    "no markup": [],
    "": [],
}


def _page(item_id, images):
    """A made-up product page with one item and a list of images."""
    layer = {"*": {"enhancedDataLayer": {"data": [{"ecommerce": {"items": [{"item_id": item_id}]}}]}}}
    linked = "<script type='application/ld+json'>{}</script>"
    return (f"<script type='text/x-magento-init'>{json.dumps(layer)}</script>"
            "<script type='text/x-magento-init'>{\"*\": {\"enhancedDataLayer\": {\"data\": [{}]}}} x</script>"
            + linked * 2 + linked.replace("{}", json.dumps({"image": images})))
