"""Address filter, phrase mining and spelling groups against plain versions, on made-up rows."""

import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from starfit.llm import collocations, spelling_variants, url_filter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n long, word string, phrase int, key string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: frequent phrases, a line in many documents, typing errors, odd and empty ones."""
    rng = random.Random(11)
    names = ["lantern", "lanterns", "lantem", "harbour", "harbor", "Harbours", "étage", "Étage", "the", "of", "a\x01b"]
    out = []
    for i in range(120):
        words = [rng.choice(names) for _ in range(rng.randrange(40))]
        text = "".join(w + rng.choice([" ", "  ", "\t", ", ", ".\n"]) for w in words)
        out.append((i, text + "See the terms of the Harbour office. " * (i % 3), rng.choice(["en", "fr", None, "und"])))
    out += [(120, None, "en"), (121, "", None), (122, " \t.,\n", "en"), (None, "lantern lantern", "en"),
            (5, "the the the the the the the", "en"), (5, "the the the the the the the", "en"),
            (123, "x" * 3000 + " " + "x" * 2999 + " " + "x" * 3000, "fr"), (124, "x" * 3000, "fr"), (125, "x" * 3000, "fr")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, 1, "clash", 2, "clash") for i, t, lang in rows], SCHEMA)


def plain_collocations(rows, longest, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if a >= min_count and len(p) > 1}
        inner = {q for p, a in often.items() for q in (p[1:], p[:-1]) if often.get(q) == a}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, cut = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        out += [(lang, rank, text.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("budget", [1_000_000, 200])
def test_collocations(docs, rows, budget):
    """A small budget extends prefixes and divides trees; the counts stay the same."""
    found = collocations.mine_collocations(docs, min_count=5, top=60, budget=budget)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, 5, 60)


def test_phrases_are_copied_in_little_memory():
    """Copying many phrases takes a few times their own size, not eight bytes and more for each of theirs."""
    text = " ".join(f"w{i:07d}" for i in range(200_000))
    words = collocations.Words(pa.record_batch({"text": [text], "lang": ["en"]}))
    first = words.starts_of(5)
    tracemalloc.start()
    phrases = words.phrases(first, 5)["phrase"]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert phrases[0].as_py() == text[:44] and phrases[-1].as_py() == text[-44:] and len(phrases) == 199_996
    assert phrases[123_456].as_py() == text[123_456 * 9:123_456 * 9 + 44]
    assert peak < 5 * 44 * len(first)


def plain_variants(rows):
    count = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-z\u00c0-\u00ff]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            count[run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run] += 1
    words = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    close = {w: sorted((v for v in words if near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: c[0] for w, c in close.items() if c and words[c[0]] >= 2 * words[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w
    return sorted((w, root(w), n, len(close[w]), form.get(w, ""), words.get(form.get(w), 0)) for w, n in words.items())


def test_spelling_variants(spark, docs, rows):
    found = spelling_variants.group_variants(docs).collect()
    assert sorted((r["word"], r["root"], r["n"], r["n_near"], r["form"] or "", r["form_n"] or 0)
                  for r in found) == plain_variants(rows)
    # A chain of made-up words, each twice as frequent as the one before.
    words = ["aaaaa" + "b" * i for i in range(9)]
    chain = [(1000 + i, " ".join([w] * (3 * 2 ** i)), "en") for i, w in enumerate(words)]
    assert [r for r in plain_variants(chain) if r[1] != words[-1]] == []
    found = spelling_variants.group_variants(spark.createDataFrame(chain, "doc_id long, text string, lang string"))
    assert {r["root"] for r in found.collect()} == {words[-1]}


def test_reduced_neighbourhoods():
    """Hashes of one-edit spellings are those of the spelled words, each once."""
    table = spelling_variants.symbol_table(3)
    letter = {str(table[ord(c)]): c for c in "abcdefghijklmnopqrstuvwxyz"}
    for word in ("a", "hello", "\u00e9ab", "mississippi"):
        r = "".join(str(table[ord(c)]) for c in word)
        spelled = ({r} | {r[:i] + r[i + 1:] for i in range(len(r))}
                   | {r[:i] + s + r[i + 1:] for i in range(len(r)) for s in "012"}
                   | {r[:i] + s + r[i:] for i in range(len(r) + 1) for s in "012"})
        whole, _, _ = spelling_variants.reduced_hashes(pa.array(["".join(letter[c] for c in s) for s in spelled]), 3)
        _, _, around = spelling_variants.reduced_hashes(pa.array([word]), 3)
        assert sorted(whole) == sorted(around)


def test_url_rules(spark):
    urls = {None: ("", "", None), "no address": ("", "", None), "http://Blog.Example.NET/EN/1": ("blog.example.net", "/EN/1", "net/"),
            "x://example.net/en/?a://b/": ("example.net", "/en/", "example.net/en/"), "x://net": ("net", "", None),
            "x://myexample.com/de/1": ("myexample.com", "/de/1", None), "x://a.example.com/de/#x": ("a.example.com", "/de/", "example.com/de/"),
            "x://\u00c9.org/fr/": ("\u00c9.org", "/fr/", "org/fr/"), "x://h?/p": ("h", "", None)}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    found = url_filter.judge_urls(pages).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        host, path, rule = list(urls.values())[r["page_id"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == {"net/": "block", "example.com/de/": "block", None: r["verdict"]}.get(rule, "allow")


def test_url_regression_on_held_out_sites():
    """Ten models, each judging the tenth of the labelled sites that it has not seen."""
    sites = [(s, False) for s in url_filter.ALLOWED] + [(s, True) for s in url_filter.BLOCKED]
    right = 0
    for fold in range(10):
        rest = [s for s in sites if zlib.crc32(s[0].encode()) % 10 != fold]
        held = [s for s in sites if zlib.crc32(s[0].encode()) % 10 == fold]
        model = url_filter.train(*zip(*rest))
        right += sum((p >= 0.5) == blocked for p, (_, blocked) in zip(url_filter.probability([s for s, _ in held], *model), held))
    assert right / len(sites) >= 0.85


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations.mine_collocations(empty).isEmpty()
    assert spelling_variants.group_variants(empty).isEmpty()
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).isEmpty()
