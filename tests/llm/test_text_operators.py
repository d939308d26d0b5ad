"""The text operators against plain versions, on small made-up rows."""

import hashlib
import os
import random
import re

import pytest

from starfit.llm import (decontaminate, html_text, jaccard_join, license_scan, order_minhash,
                         passage_dedup, quality, repeats, sampled_pieces, suffix_dedup, token_counts)
from starfit.llm.texts import byte_values

SCHEMA = "doc_id long, text string, n_words string, spans string"
MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def prose(rng, words):
    return " ".join(rng.choice(["the", "of", "Kiln", "barrow", "é", "stone,", "at"]) + str(rng.randrange(300))
                    for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, odd and empty ones."""
    rng = random.Random(5)
    base, passage = prose(rng, 200), prose(rng, 70)
    near = base.split()
    near[100] = "changed"
    return {1: base, 2: base, 3: " ".join(near), 4: prose(rng, 40) + "\n" + passage, 5: None, 6: "", 7: " \t\n",
            8: passage + " " + prose(rng, 30), 9: "a b", 10: "A  b", 11: "x" * 700, 12: passage + " " + passage,
            13: "Under the MIT License; or the gnu General Public\nLicense.", 14: "日本語 テキスト 🙂"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    rows = df.collect()
    assert len(rows) == len({r["doc_id"] for r in rows})
    return {r["doc_id"]: r for r in rows}


def test_page_text(spark):
    page = ('<html><head><title>T</title><script>"</p>"</script></head><nav><a href=x>Home</a></nav>'
            '<div class="cookie-notice">We use cookies on this site</div><article><h1>A &amp; B</h1>'
            '<p>One\n two<br>three <b>four</b></p><p>5</p><div class=comments><p>Nice!</p></div></article>'
            '<aside>More</aside><footer>&copy; us</footer></html>')
    pages = spark.createDataFrame([(1, None, page), (2, "u", None), (2, "u", ""), (None, "u", "<")],
                                  "page_id long, url string, html string")
    rows = html_text.extract_text(pages).collect()
    assert [r["text"] for r in rows if r["page_id"] == 1] == ["A & B\nOne two three four\n5"]
    assert len(rows) == 4 and [r["text"] for r in rows if r["page_id"] == 2] == ["", ""]


def test_near_duplicates(docs, texts, nothing):
    got = by_id(jaccard_join.near_duplicates(docs))
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(sets[i]), label[i]) for i in sets}
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_shared_part_is_certain():
    import numpy as np
    rng = np.random.default_rng(3)
    for size in [7, 8, 13, 14, 40, 200, 900]:
        for _ in range(40):
            found = rng.integers(0, 2**63, size).astype(np.uint64)
            other = found[: -(-size * 85 // 100)]
            assert set(jaccard_join.part_keys(found)) & set(jaccard_join.part_keys(other))


@pytest.mark.parametrize("percent", [80, 85])
def test_short_texts_never_meet(percent):
    """Sets that can link with no other set share no key; the next larger ones still meet."""
    import numpy as np
    rng = np.random.default_rng(4)
    least = -(-percent // (100 - percent))
    for size in range(1, least):
        assert not any(len(jaccard_join.part_keys(rng.integers(0, 2**63, size).astype(np.uint64), percent))
                       for _ in range(20))
    for _ in range(200):
        found = rng.integers(0, 2**63, least + 1).astype(np.uint64)
        assert set(jaccard_join.part_keys(found, percent)) & set(jaccard_join.part_keys(found[1:], percent))


def test_suffix_array_matches_sorting():
    rng = random.Random(2)
    for _ in range(300):
        text = [rng.randint(1, 3) for _ in range(rng.randrange(50))] + [0]
        assert suffix_dedup.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_bytes(docs, texts, nothing):
    got = by_id(suffix_dedup.remove_repeated_bytes(docs).select("row.doc_id", "kept", "n_removed"))
    seen = set()
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = set()
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(raw[at:at + 100])
        assert got[i]["kept"] == bytes(b for at, b in enumerate(raw) if at not in gone)
    assert suffix_dedup.remove_repeated_bytes(nothing).count() == 0


def test_repeated_passages(docs, texts, nothing):
    got = by_id(passage_dedup.remove_repeated_passages(docs).select("row.doc_id", "kept", "n_removed"))
    seen = {}
    for i, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at:at + 50]), i) < i:
                gone.update(range(at, at + 50))
        assert got[i]["kept"] == " ".join(w for at, w in enumerate(words) if at not in gone)
        assert got[i]["n_removed"] == len(gone)
    assert passage_dedup.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("line", [70, 90])
def test_common_line_in_new_surroundings(spark, line):
    """However many texts hold a line, each index stays small and the spans stay exact."""
    rng = random.Random(line)
    # Made-up texts around one line; some also share what follows it.
    common, *tails = ("".join(rng.choices("abcdefgh ", k=k)) for k in (line, *[80] * 40))
    made = {i: "".join(rng.choices("ijklmnop ", k=70)) + common + (
        tails[i % 40] if i % 30 == 0 else "".join(rng.choices("qrstuvwx ", k=80))) for i in range(4000)}
    too_large = spark.sparkContext.accumulator(0)

    def index(parts, usable, order):
        too_large.add(int(sum(map(len, parts)) > 250_000))
        return suffix_dedup.earliest_by_suffix_array(parts, usable, order)

    rows = spark.createDataFrame(list(made.items()), "doc_id long, text string").coalesce(4)
    found = by_id(repeats.repeated_spans(rows, lambda starts, raw: (byte_values(raw), starts), 100, 50, True, index))
    seen = set()
    for i, text in made.items():
        gone = set()
        for at in range(len(text) - 99):
            if text[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(text[at:at + 100])
        spans = repeats.merged(found[i]["spans"]) if i in found else []
        assert {at for low, high in spans for at in range(low, high)} == gone
    assert too_large.value == 0


def test_licenses(docs, texts, nothing):
    got = by_id(license_scan.scan_licenses(docs))
    assert set(got) == set(texts)
    row = got[13]
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
        10, 2, 2, 7, "gpl,mit")
    assert got[5]["n_words"] == 0 and got[1]["first_word"] is None and got[1]["labels"] == ""
    assert license_scan.scan_licenses(nothing).count() == 0


def test_token_counts(docs, texts, nothing):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = by_id(token_counts.count_tokens(docs, MODEL))
    assert {i: r["n_tokens"] for i, r in got.items()} == {i: len(model.encode(t or "")) for i, t in texts.items()}
    assert token_counts.count_tokens(nothing, MODEL).count() == 0


def test_fingerprints(docs, texts, nothing):
    got = by_id(order_minhash.fingerprint_edits(docs))
    assert got[1]["fingerprint"] == got[2]["fingerprint"] and got[1]["near_next"] == 1.0
    assert got[2]["near_next"] > 0.5 > got[3]["near_next"]
    last, first = texts[14], texts[1]
    half = len(last) // 2
    edited = last[:len(last) - half] + first[:half]
    assert got[14]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert order_minhash.fingerprint_edits(nothing).count() == 0


def test_fingerprints_of_rows_without_or_with_shared_ids(spark):
    rng = random.Random(6)
    rows = [(i // 3, prose(rng, 9)) for i in range(60)]
    apart = [(None, prose(rng, 9)), (None, prose(rng, 9)), (None, None)]
    got = order_minhash.fingerprint_edits(spark.createDataFrame(rows + apart, "doc_id long, text string")).collect()
    rows.sort(key=lambda r: (r[0], r[1].encode()))
    pairs = [(i, t, after) for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True)]
    pairs += [(None, t or "", t or "") for _, t in apart]
    assert sorted((str(r["doc_id"]), r["edited_sha256"]) for r in got) == sorted(
        (str(i), hashlib.sha256(order_minhash.edited_text(t, after).encode()).hexdigest()) for i, t, after in pairs)


def test_sampled_segmentations(docs, texts, nothing):
    got = by_id(sampled_pieces.sample_segmentations(docs, MODEL, 3))
    assert set(got) == set(texts) and all(r["decoded"] for r in got.values())
    assert len({tuple(s["ids"]) for s in got[1]["samples"]}) == 3
    assert sampled_pieces.sample_segmentations(nothing, MODEL).count() == 0


def test_benchmark_passages(spark, docs, texts, nothing):
    shared = texts[8].split()[5:45]
    items = spark.createDataFrame([(1, " ".join(shared)), (2, None), (3, ""), (4, "words that no text holds")],
                                  "item_id long, text string")
    found = decontaminate.find_benchmark_passages(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(4, 1), (8, 1), (12, 1)}
    assert decontaminate.find_benchmark_passages(nothing, items).count() == 0


def test_quality_on_held_out_rows(spark, docs, nothing):
    rng = random.Random(9)
    rows = [(i, prose(rng, 60) if i % 2 else prose(rng, 60).upper().replace(" ", "!! ")) for i in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scored = quality.score_quality(known, labels).where("held_out").collect()
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in scored) >= 0.9 * len(scored) > 0
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(nothing, labels).count() == 0


def paragraph(words):
    """Made-up running text of so many words."""
    return " ".join(f"word{i}" for i in range(words))


@pytest.fixture(scope="module")
def tree():
    import numpy as np
    table = np.array(html_text.LABELLED, dtype=float)
    return html_text.train_tree(table[:, :-1], table[:, -1])


@pytest.mark.parametrize("words", [3, 12, 21, 24, 27, 60, 400])
@pytest.mark.parametrize("around", ["<footer>{}</footer>", "<div class='ad-box'>{}</div>",
                                    "<section id=userComments><p>{}</p></section>", "<aside>{}</aside>"])
def test_surroundings_of_any_length_go(tree, words, around):
    text = paragraph(50)
    for page in ("<article><p>{0}</p></article>{1}", "<article><p>{0}</p>{1}</article>", "<p>{0}</p>{1}"):
        assert html_text.main_text(page.format(text, around.format(paragraph(words))), tree) == text


def test_articles_without_a_tag_and_in_marked_wrappers(tree):
    text = [paragraph(n) for n in (40, 70, 35)]
    body = "".join(f"<p>{t}</p>" for t in text)
    menu = "<ul><li><a href=a>Home</a></li><li><a href=b>News of the day</a></li></ul>"
    for page in (f"{menu}<div>{body}</div>", f"<div class='layout has-sidebar'><article>{body}</article></div>",
                 f"<main class=post-with-comments>{body}</main>", f"<form id=page><article>{body}</article></form>",
                 f"<div class=sidebar-right><article>{body}</article><aside><article>Other</article></aside></div>",
                 f"<article>{body}</article><div class=sidebar><article><p>{text[0]}</p></article></div>"):
        assert html_text.main_text(page, tree).split("\n") == text


def test_broken_pages_take_linear_time(tree):
    import time
    start = time.monotonic()
    for page in ("<a " * 300_000, "<script " * 100_000, "<div>" * 100_000 + "</ul>" * 100_000, "<a \"" * 200_000):
        html_text.main_text(page, tree)
    assert time.monotonic() - start < 30


def test_texts_that_share_an_id_stay_apart(spark):
    rng = random.Random(8)
    passage, other, last = prose(rng, 60), prose(rng, 100), prose(rng, 20)
    rows = [(1, passage, 0), (2, other, 0), (2, passage + " " + last, 0), (2, other, 0), (None, passage, 0)]
    shared = spark.createDataFrame(rows, "doc_id long, text string, `n.words` int")
    kept = sorted((r["row"]["doc_id"] or 0, r["kept"]) for r in
                  passage_dedup.remove_repeated_passages(shared).collect())
    assert kept == sorted([(0, passage), (1, passage), (2, other), (2, other), (2, last)])
    left = sorted((r["row"]["doc_id"] or 0, r["n_removed"]) for r in
                  suffix_dedup.remove_repeated_bytes(shared).collect())
    assert left == sorted([(0, 0), (1, 0), (2, 0), (2, 0), (2, len(passage.encode()))]) or \
        left == sorted([(0, 0), (1, 0), (2, 0), (2, 0), (2, len(passage.encode()) + 1)])
    found = license_scan.scan_licenses(spark.createDataFrame(
        [(7, "general public"), (7, "license"), (None, "the MIT license"), (None, "none")], "doc_id long, text string"))
    assert sorted(r["labels"] for r in found.collect()) == ["", "", "", "mit"]


def test_whole_characters_stay_when_a_cut_parts_one(spark):
    shared = "x" + "é" * 60
    rows = [(1, "aé" + shared[1:]), (2, "� ü" + "b" + "é" * 60 + "�"), (3, "日本" + shared)]
    out = suffix_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), True)
    got = {r["row"]["doc_id"]: r["kept"] for r in out.collect()}
    assert got[2] == "� üb�" and got[3] == "日本x"


def test_long_texts_take_part_in_training(spark):
    rng = random.Random(9)
    rows = [(i, ("good words flow. " if i % 2 else "#$% 99 |||| ") * rng.randrange(500, 900)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    assert all(r["predicted"] == r["doc_id"] % 2 for r in quality.score_quality(docs, labels).collect())
