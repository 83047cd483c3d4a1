import random

import numpy as np
import pytest

from retailstar.llm.url_filter import Bloom, Cascade, Rule, build_cascade, judge_urls

RULES = [
    Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "a.b.org", "/x"),
]


def slow_verdict(url):
    """Every rule against one URL."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end]), rest[end:]
        path = rest[:min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_verdicts_match_trying_every_rule(spark):
    rng = random.Random(4)
    hosts = ["example.com", "www.example.com", "WWW.Example.COM", "m.www.example.com", "notexample.com", "x.net", "net", "a.b.org", "b.org", "com", "É.com", ""]
    paths = ["", "/", "/en", "/en/", "/en/1?u=://x", "/es/a#b", "/es", "?q=/en/", "#/es/", "/x", "/xy", "//en/", "/en/" + "long" * 5000]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme.com/en/", "://", "a://b://example.com/en/", "http://a\nb.com/\n"]
    urls += [f"https://{rng.randrange(10**6)}.{rng.choice(hosts)}/{rng.choice(['en', 'es'])}/{i}" for i in range(2000)] * 2
    urls += ["http://" + "a." * 3000 + "example.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "url as host", "1 as pairs")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, RULES).collect()}
    assert got == {i: slow_verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}
    with pytest.raises(ValueError):
        judge_urls(pages, [*RULES, RULES[0]])


def test_a_cascade_is_exact_over_its_universe(spark):
    rng = np.random.default_rng(1)
    universe = np.unique(rng.integers(-2**63, 2**63, 20000))
    listed = rng.choice(universe, 900, replace=False)
    frame = spark.createDataFrame([(int(k),) for k in universe], "key long")
    cascade = build_cascade(np.append(listed, 5), frame)
    assert len(cascade.levels) > 2
    assert (cascade.has(universe) == np.isin(universe, listed)).all()
    assert not Cascade().has(universe).any()
    first = Bloom(listed, 0.01, 0)
    assert first.has(listed).all() and first.has(universe).mean() < 0.1
