"""Results of the text operators against brute force, exact round trips and held-out labels."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from firelake.llm import components, decontamination, html_extraction, jaccard_join, language_id, line_dedup, packing, quality_rules, queries, token_counts
from tests.llm.builders import prose
from tests.support import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_statistics_match_brute_force(spark, folder, texts):
    for r in queries.document_quality_rules(spark, folder).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        covered = {k for i, run in enumerate(runs) if often[run] > 1 for k in range(i, i + 8)}
        lines = [x for x in texts[r.doc_id].split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_order_of_rules_never_changes_the_verdict(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judge = lambda rules: {r.doc_id: r.kept for r in quality_rules.judge(docs, rules=rules).select("row.doc_id", "kept").collect()}
    assert judge(quality_rules.cascade_rules()) == judge(quality_rules.cascade_rules()[::-1])


def test_held_out_accuracy(spark):
    base = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    found = queries.document_languages(spark, base).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    scored = queries.document_quality_scores(spark, base).where("held_out").join(labels, "doc_id")
    assert scored.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("a")).agg(F.min("a")).first()[0] > 0.9


def test_token_counts_match_the_tokenizer(spark, folder, texts):
    scores = token_counts.read_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [("<unk>", 0.0), *[(f"<0x{b:02X}>", -1e12) for b in range(256)], *scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    for r in queries.document_token_counts(spark, folder).collect():
        text = texts[r.doc_id]
        assert r.n_tokens == (len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids) if text else 0)


def test_packed_pieces_hold_the_tokenizers_ids(spark, folder, texts):
    tokenizer = Tokenizer.from_str(queries.tokenizer_definition())
    rows = queries.packed_sequences(spark, folder).collect()
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 0], dtype="<u4")[r.start : r.start + r.length]
        assert (r.start, r.length, r.ids_crc32) == (2048 * r.piece, len(ids), zlib.crc32(ids.tobytes()))
    for sequence in {r.sequence_id for r in rows}:
        place = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == place
            place += r.length
        assert place <= 2048


def test_special_tokens_in_a_text_keep_their_id():
    definition = queries.tokenizer_definition()
    texts = ["eins zwei", "Ende<|endoftext|>Neu <|startoftext|>", None, "<|ENDOFTEXT|> drei", "vier"]  # made up for the test
    ids, bounds = packing._Tokenize(definition, 2048).ids(pa.array(texts))
    tokenizer = Tokenizer.from_str(definition)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    assert 49407 in ids


def test_swaps_empty_a_sequence():
    assert len(packing.pack([6, 5, 4, 3, 2], 10)) == 2
    assert len(packing._swap([[0, 1], [2, 3], [4, 5]], [6, 2, 7, 1, 3, 1], 10)) == 2


def fewest_bins(lengths, capacity):
    """By trying every way to place the pieces, one after the other."""
    best = len(lengths)

    def place(at, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(lengths):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + lengths[at] <= capacity:
                place(at + 1, [*bins[:i], bins[i] + lengths[at], *bins[i + 1 :]])
        place(at + 1, [*bins, lengths[at]])

    place(0, [])
    return best


def test_number_of_sequences():
    """The fewest possible for nearly all small cases, and close to the lower bound for many mid-length pieces."""
    rng = random.Random(8)
    cases = [[rng.randint(5, 60) for _ in range(9)] for _ in range(60)]
    more = [len(packing.pack(c, 100)) - fewest_bins(sorted(c, reverse=True), 100) for c in cases]
    assert min(more) == 0 and sum(more) <= 1
    for seed in range(3):
        lengths = [random.Random(seed * 10_000 + i).randint(400, 700) for i in range(1500)]
        bins = packing.pack(lengths)
        assert sorted(i for b in bins for i in b) == list(range(1500)) and max(sum(lengths[i] for i in b) for b in bins) <= 2048
        assert len(bins) <= 1.025 * sum(lengths) / 2048


def test_similar_texts_match_brute_force(spark):
    words = prose(5, 60).split()
    texts = [" ".join([*words[:i], "neu", *words[i + 1 :]]) if i else " ".join(words) for i in range(0, 60, 7)] + [prose(6, 50), prose(7, 3), prose(7, 3).upper()]
    runs = lambda t: {tuple(t.lower().split()[i : i + 5]) for i in range(max(1, len(t.split()) - 4))}
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if len(runs(texts[a]) & runs(texts[b])) >= 0.8 * len(runs(texts[a]) | runs(texts[b]))]
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {i: n for i, (_, n) in got.items()} == {i: sum(i in x for x in links) for i in range(len(texts))}
    assert all(got[a][0] == got[b][0] for a, b in links)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (60, 40), (40, 60)]
    got = {r.node: r.root for r in components.connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {40: 40, 50: 40, 60: 40}


def test_lines_with_one_edited_word_go(spark):
    line = "eins zwei drei vier fünf sechs sieben acht neun"
    docs = [(1, line), (2, line.replace("vier", "VIER")), (3, line.replace("vier", "elf")), (4, line + " zehn"), (5, line.replace("zwei ", "")), (6, line.replace("vier", "elf").replace("acht", "elf")), (7, "kurz\n" + line + "\nkurz")]
    got = {r.doc_id: r.text for r in line_dedup.remove_copies(spark.createDataFrame(docs, "doc_id long, text string")).select("row.doc_id", "text").collect()}
    # Document 6 differs by one word from document 3, which is earlier
    assert got == {1: line, 2: "", 3: "", 4: "", 5: "", 6: "", 7: "kurz"}


def test_short_lines_go_if_they_are_exact_copies(spark):
    docs = [(1, "Alle Rechte vorbehalten.\n\nEnde\n\nende"), (2, "alle  Rechte vorbehalten.\nKeine Rechte vorbehalten."), (3, "Neu\nEnde")]
    got = {r.doc_id: r.text for r in line_dedup.remove_copies(spark.createDataFrame(docs, "doc_id long, text string")).select("row.doc_id", "text").collect()}
    assert got == {1: "Alle Rechte vorbehalten.\n\nEnde\n", 2: "Keine Rechte vorbehalten.", 3: "Neu"}


def test_line_dedup_matches_brute_force(spark):
    """Lines of 5 to 11 words with few words to choose from, so that many differ by one word or none."""
    rng = random.Random(12)
    bases = [[rng.choice("abcd") + str(i % 3) for i in range(n)] for n in (5, 7, 8, 8, 9, 10, 11)]

    def line():
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice([[], ["x"], ["y"]])
        return " ".join(words)

    docs = [(i, "\n".join(line() for _ in range(rng.randint(0, 6)))) for i in range(60)]
    near = lambda a, b: a == b or max(len(a), len(b)) >= 8 and abs(len(a) - len(b)) < 2 and any(
        a[:i] + a[i + p :] == b[:i] + b[i + q :] for i in range(max(len(a), len(b))) for p, q in ((1, 1), (1, 0), (0, 1)))
    seen, expected = [], {}
    for i, text in docs:
        kept = []
        for x in text.split("\n"):
            words = x.split()
            if not (words and any(near(words, other) for other in seen)):
                kept.append(x)
            seen += [words] if words else []
        expected[i] = "\n".join(kept)
    got = line_dedup.remove_copies(spark.createDataFrame(docs, "doc_id long, text string")).select("row.doc_id", "text")
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_paraphrased_passages_are_found(spark):
    item = prose(20, 40)
    changed = [w if i % 8 else "anders" for i, w in enumerate(item.split())]
    docs = [(1, prose(21, 300) + " " + item + " " + prose(22, 200)), (2, prose(23, 100) + " " + " ".join(changed)), *[(i, prose(i, 400)) for i in range(30, 60)]]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, prose(99, 25))], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, "7"), (2, "7")}


def test_passages_are_found_with_words_that_others_use_alike(spark):
    rng = random.Random(5)
    common = "der die das und in zu den mit von".split()

    orders = {i: " ".join(rng.sample(common, 9)) for i in range(72)}
    own = lambda i: f"beide{i // 2} eins{i} zwei{i}"
    items = [(i, f"{order} {own(i)}") for i, order in orders.items()]
    changed = {i: f"{order} {own(i ^ 1).split(' ', 1)[1]}" for i, order in orders.items()}
    docs = [(i, " ".join(rng.choices(common, k=60)) + " " + text + " " + " ".join(rng.choices(common, k=60))) for i, text in changed.items()]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert sum((i, str(i)) in pairs for i in changed) >= 0.9 * len(items)


def test_passages_of_a_large_benchmark_are_found(spark):
    items = [(i, prose(1000 + i, 38)) for i in range(1200)]
    changed = lambda text: " ".join("anders" if k == 20 else w for k, w in enumerate(text.split()))
    docs = [(i, prose(5000 + i, 13) + " " + (changed(text) if i % 2 else text) + " " + prose(9000 + i, 13)) for i, text in items]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} >= {(i, str(i)) for i, _ in items}


def test_short_passages_are_found(spark):
    items = [(n, " ".join(f"{w}{n}" for w in "wer hat im jahr den ersten brief an sie".split()[:n])) for n in range(1, 10)]
    docs = [(n, prose(n, 200) + " " + text + " " + prose(50 + n, 200)) for n, text in items] + [(20, prose(60, 90) + " " + items[7][1].replace("jahr8", "mai") + " " + prose(61, 90)), (21, prose(62, 90) + " wer3 hat3 nie im3")]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(n, str(n)) for n, _ in items} | {(20, "8")}
    assert {r.item_id for r in found.where("short_item").collect()} == {"1", "2", "3", "4"}


def test_main_text():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header>Top</header><div class="side-bar menu"><a href=x>Home</a></div>
    <article><h1>Kopf &amp; Fuß</h1><p>Ein   Satz<br>mit <b>Wort</b>.<p>Kurz.<aside>Werbung</aside><script>"</p>"</script><p>Ende.<section id="comments"><p>Toll!</section></article>
    <form>Suche</form><footer>Impressum</footer></body>"""
    assert html_extraction.main_text(page) == "Kopf & Fuß\nEin Satz mit Wort.\nKurz.\nEnde."
    plain = "<ul><li><a>Start</a><li><a>Hilfe</a></ul>" + "<p>" + "<p>".join([prose(1, 30), "Kurz.", prose(2, 30)]) + "<div><a>Weiter</a></div><div><a>Mehr</a></div><div><a>Noch mehr</a></div>"
    assert html_extraction.main_text(plain).split("\n")[-3:] == [prose(1, 30), "Kurz.", prose(2, 30)]


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "site-content has-sidebar", "elementor-widget-wrap widget"])
def test_wrappers_of_the_article_stay(name):
    text = prose(1, 40) + "\n" + prose(2, 30)
    body = "<p>" + text.replace("\n", "<p>")
    for inner in (body, f"<article>{body}</article>", f"<main>{body}</main>"):
        page = f'<div class="{name}"><div class="sidebar"><p>Werbung</div>{inner}<div id="comments"><article>Toll!</article></div></div>'
        assert html_extraction.main_text(page) == text
    assert html_extraction.main_text(f'<main><div class="{name}">{body}</div></main>') == text


def test_links_in_the_middle_of_an_article_do_not_end_it():
    links = "".join(f"<li><a href=x>Mehr {i}</a>" for i in range(6))
    page = f"<p>{prose(1, 40)}<ul>{links}</ul><p>{prose(2, 60)}<ul>{links}</ul><p>{prose(3, 30)}"
    got = html_extraction.main_text(page).split("\n")
    assert [x for x in got if not x.startswith("Mehr")] == [prose(1, 40), prose(2, 60), prose(3, 30)]


@pytest.mark.parametrize("part", [
    '<h2 id="cookies">Kekse</h2>', '<section id="related-work">Andere Arbeiten.</section>', '<p data-id="share">Ein Satz.</p>', "<header><h1>Titel</h1></header>",
    '<div id="cookies"><p>Wie man Kekse backt.</div>', '<section class="notices">Ein Aushang.</section>', "<h2><a href=x>Titel</a></h2>", "<p><a href=x>Quelle</a>"])
def test_names_alone_do_not_remove_text_of_an_article(part):
    """Made-up parts at the beginning, in the middle and at the end of an article."""
    words = re.sub("<[^>]*>", "", part)
    page = lambda *parts: html_extraction.main_text("<nav>Start</nav><article>" + "".join(parts) + "</article>")
    assert page(part, "<p>Eins.", "<p>Zwei.") == words + "\nEins.\nZwei."
    assert page("<p>Eins.</p>", part, "<p>Zwei.") == "Eins.\n" + words + "\nZwei."
    assert page("<p>Eins.</p>", part) == "Eins.\n" + words


def test_windows_drop_menus_in_a_marked_article():
    links = "".join(f"<li><a href=x>Mehr {i}</a>" for i in range(3))
    assert html_extraction.main_text(f"<article><ul>{links}</ul><p>Eins.<ul>{links}</ul><p>Zwei.<ul>{links}</ul></article>") == "Eins.\nZwei."


def test_short_last_paragraph_after_links_stays():
    links = "".join(f"<li><a href=x>Mehr {i}</a>" for i in range(6))
    assert html_extraction.main_text(f"<ul>{links}</ul><p>{prose(1, 40)}<ul>{links}</ul><p>Ende.</p><ul>{links}</ul>") == prose(1, 40) + "\nEnde."


def test_comments_in_markup_leave_no_space():
    assert html_extraction.main_text("<p>Hi <!-- -->Bob<!-- -->!") == "Hi Bob!"


def test_copies_of_one_text_do_not_hide_its_language(spark):
    docs = [(i, "die katze schläft auf der bank " + prose(i, 20), "de") for i in range(100)] + [(i, "the cat sleeps on the bench " + str(i), "en") for i in range(100, 300)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    copies = spark.range(60_000).selectExpr("id AS doc_id", "'immer derselbe satz' AS text", "'de' AS lang")
    assert language_id.fit(df.union(copies), per_language=50).languages.count("de") > 1
