"""Quality, shards, host rules, personal data, token ids and known passages on small made-up tables."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from armscope.llm import benchmark_leaks, personal_data, quality
from armscope.llm.alignment import local_alignments
from armscope.llm.host_rules import RULES, SYMBOLS, host_filtered, host_verdicts
from armscope.llm.licenses import MIN_COVERAGE, TEMPLATES, with_licenses
from armscope.llm.pieces import Normalizer, encoded
from armscope.llm.shards import sharded
from tests.llm.texts import WORD, odd_docs, odd_rows


def test_classifier_separates_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scores = quality.quality_scores(spark, folder).where("held_out")
    rows = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("quality", "predicted").collect()
    right = Counter((r.quality, r.quality == r.predicted) for r in rows)
    assert right[0, True] > 9 * right[0, False] and right[1, True] > 50 * right[1, False]


def test_scores_of_odd_rows_and_without_labels(spark):
    docs = odd_docs(spark, odd_rows())
    weights = quality.train(docs.selectExpr("doc_id", "text", "cast(null as int) as label"))
    rows = quality.scored(docs, weights).select("score").collect()
    assert len(rows) == docs.count() and {r.score for r in rows} == {0.5}


@pytest.mark.parametrize("block_bytes", [1 << 24, 3_000])
def test_shards_hold_nearly_equal_bytes_and_all_rows(spark, block_bytes):
    rows = [(i, f"text {i % 400}") for i in range(2_000)] + [(i, "hot text") for i in range(2_000, 3_500)]
    rows += [(None, None), (7, ""), (7, "")]
    placed = sharded(odd_docs(spark, rows), 8, block_bytes=block_bytes).collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter(rows)
    slots, sizes = defaultdict(list), Counter()
    for r in placed:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        assert r.size == len((r.text or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 30
    assert sharded(odd_docs(spark, rows).limit(0)).count() == 0


def test_host_rules_measure_texts_exactly_and_reject_failing_hosts(spark):
    rows = odd_rows()
    docs = odd_docs(spark, rows).selectExpr("*", "case when doc_id < 60 then 'a' when doc_id < 110 then 'b' end as source")
    found = host_filtered(docs).collect()
    want = Counter()
    for doc_id, text in rows:
        text = text or ""
        w, seen = WORD.findall(text), Counter()
        grams = Counter(zip(w, w[1:], w[2:]))
        covered = {k + d for k in range(len(w) - 2) if grams[tuple(w[k:k + 3])] > 1 for d in range(3)}
        seen.update(line for line in text.split("\n") if WORD.search(line))
        want[doc_id, len(w), sum(map(len, w)), sum(c in SYMBOLS for c in text), sum(seen.values()) - len(seen),
             len(covered), len(w) < 50 or 2 * len(covered) > len(w)] += 1
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in found) == want
    assert all(r.host_kept for r in found if r.host is None)

    good = " ".join(f"word{k}" for k in range(60))
    hosts = [(i, "short", "bad.example") for i in range(40)] + [(40, good, "bad.example"), (41, "short", "new.example")]
    hosts += [(i, good, f"h{i % 9}.example") for i in range(42, 400)]
    kept = {r.doc_id for r in host_filtered(spark.createDataFrame(hosts, "doc_id long, text string, source string"))
            .where("kept").collect()}
    assert kept == set(range(42, 400))


def _verdicts(spark, hosts):
    """Verdicts on made-up hosts, given as name: (documents, how many are too short)."""
    rows = [(h, k < bad) for h, (n, bad) in hosts.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "host string, failed_short boolean")
    return {r.host: r for r in host_verdicts(docs.selectExpr("*", *[f"false as failed_{r}" for r in RULES[1:]])).collect()}


def test_hosts_are_judged_against_the_others(spark):
    usual = {f"h{k}": (200, 4 + k % 3) for k in range(12)}
    found = _verdicts(spark, usual | {"bad": (300, 120), "new": (3, 3), "large": (4000, 100)})
    assert {h for h, r in found.items() if not r.host_kept} == {"bad"}

    hosts = {"a": (10, 1), "b": (40, 20), "c": (100, 10), "d": (50, 45)}
    rates, parts, sizes = np.array([0.1, 0.5, 0.1]), [0.2, 0.8, 1], np.array([10, 40, 100])  # of the others of d
    mean = np.average(rates, weights=parts)
    spread = np.average((rates - mean) ** 2, weights=parts) * 3 / 2 - mean * (1 - mean) * np.average(1 / sizes, weights=parts)
    weight = max(1, min(50, mean * (1 - mean) / spread - 1))
    found = _verdicts(spark, hosts)["d"]
    assert found.rate_short == pytest.approx((45 + weight * mean) / (50 + weight))
    assert found.limit_short == pytest.approx(min(0.6, mean + 3 * spread ** 0.5))
    assert not found.host_kept and found.limit_symbols == 0.2

    assert {h: r.host_kept for h, r in _verdicts(spark, {"only": (9, 9)}).items()} == {"only": False}
    assert {h: r.host_kept for h, r in _verdicts(spark, {"one": (9, 0), "two": (9, 5)}).items()} == {"one": True, "two": True}
    assert _verdicts(spark, {}) == {}


# Addresses and numbers below are made up for the test.
def test_patterns_equal_their_plain_expressions():
    def plain(t):
        out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", t)]
        out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", t)
                if all(int(p) <= 255 for p in m[0].split("."))]
        for kind, pattern, low, high in (("card", r"[0-9]([ -]?[0-9])+", 14, 19),
                                         ("phone", r"\+[0-9][ ().0-9-]+[0-9]", 10, 15)):
            for m in re.finditer(pattern, t):
                digits = re.sub("[^0-9]", "", m[0])
                if low <= len(digits) <= high and (kind == "phone" or personal_data.passes_luhn(digits)):
                    out.append((kind, *m.span()))
        return sorted(out, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))

    rng = random.Random(3)
    parts = ["a", "@", ".", "1", "22", "300", "+", "-", " ", "(", "é", "400012341234", "%", "0", "7"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(30)))
        assert personal_data.pattern_spans(text) == plain(text)
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


def test_field_adds_spans_and_leaves_clean_texts_alone(spark):
    rows = [(1, "please pay with 4929 1234 5678 9013 now"), (2, "released 2019-01-02 under version 3.1, 12 files"),
            (3, "mail to bo.li@mail.example.org today"), (4, None), (5, ""), (6, "é " * 50_000 + "1")]
    docs = odd_docs(spark, rows)
    found = personal_data.with_personal_data(docs)
    out = {r.doc_id: r for r in found.withColumn("clean", personal_data.redacted(found.text, found.spans)).collect()}
    assert {i for i, r in out.items() if r.spans} == {1, 3}
    assert out[1].clean == "please pay with <card> now" and out[3].clean == "mail to <email> today"
    assert out[4].clean is None and out[2].clean == rows[1][1]


def test_token_ids_and_text_equal_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    rng = random.Random(1)
    odd = ["".join(rng.choice("ab  \n\t\r▁é́ﬁ中<s>1２ 　\x00😀") for _ in range(rng.randrange(14))) for _ in range(800)]
    rows = odd_rows() + [(1_000 + i, t) for i, t in enumerate(odd)]
    for r in encoded(odd_docs(spark, rows).selectExpr("text as t", "text"), file, doc_id="t").collect():
        text = r.doc_id or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids)
        ends = np.frombuffer(r.token_ends, "<u4")
        assert len(ends) == len(ids) and (np.diff(ends.astype(int)) >= 0).all() and ends[-1] == len(text.encode())


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc", "nmt_nfkc_cf"])
def test_normalisation_equals_the_library(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    own = Normalizer(sentencepiece_model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec()))
    rng = random.Random(2)
    for _ in range(4_000):
        text = "".join(rng.choice("aB  \n\té́ﬁ中１２ 　😀Ⅷ㍿") for _ in range(rng.randrange(12)))
        normalized, sources = own(text)
        assert normalized.decode() == library.normalize(text)
        assert len(sources) == len(normalized) + 1 and sources[-1] == len(text.encode())


def test_alignment_scores_equal_the_full_table():
    rng = random.Random(4)
    pairs = []
    for _ in range(150):
        a = [rng.randrange(1, 12) for _ in range(rng.randrange(25))]
        b = [x if rng.random() < 0.8 else rng.randrange(1, 12) for x in a if rng.random() < 0.9]
        pairs.append((a, [rng.randrange(1, 12) for _ in range(rng.randrange(6))] + b))
    found = local_alignments(*[[np.array(p[k], np.uint64) for p in pairs] for k in (0, 1)])
    for (a, b), (equal, i, j, u, v) in zip(pairs, found):
        score = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for r, x in enumerate(a):
            for c, y in enumerate(b):
                score[r + 1][c + 1] = max(0, score[r][c] + (2 if x == y else -1), score[r][c + 1] - 1, score[r + 1][c] - 1)
        best = max(map(max, score))
        rest = (j - i - equal, v - u - equal)
        assert 2 * equal - sum(rest) <= best <= 2 * equal - max(rest)


def test_edited_benchmark_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(30))) for i in range(20)] + [(98, None), (99, "too short")]
    rows = []
    for i in range(200):
        own = [word() for _ in range(rng.randrange(100))]
        if i < 20:
            copy = [w if rng.random() > 0.2 else word() for w in items[i][1].upper().split()]
            own[len(own) // 2:len(own) // 2] = copy
        rows.append((i, " ".join(own)))
    rows += [(None, None), (500, "")]
    found = benchmark_leaks.with_leaks(odd_docs(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert found.count() == len(rows)
    assert {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks} == {(i, i) for i in range(20)}


def test_edited_items_are_found_beside_verbatim_copies(spark):
    """The texts are made up for the test; each edited copy keeps little more than half of its item."""
    items = [(i, " ".join(f"w{i}x{k}" for k in range(30))) for i in range(5)]
    rows = [(i, f"before {text} after") for i, text in items]
    rows += [(10 + i, " ".join(text.split()[:16] + ["other"] * 14)) for i, text in items]
    found = benchmark_leaks.with_leaks(odd_docs(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks} == {(i + d, i) for i in range(5) for d in (0, 10)}


def test_leaks_equal_an_alignment_of_all_items_with_all_documents(spark):
    """Made-up items from two words on, copied with words changed evenly or at random, left out and put in."""
    rng = random.Random(8)
    word = lambda: rng.choice("the of and to in".split()) if rng.random() < 0.3 else f"w{rng.randrange(3000)}"
    items = [[word() for _ in range(n)] for n in (1, 2, 2, 3, 4, 5, 6, 8, 11, 15, 16, 22, 30, 45)]
    texts = [[word() for _ in range(rng.randrange(90))] for _ in range(60)]
    for item in items:
        for every in (2, 3, 4):
            texts.append([word() if k % every == 1 else w for k, w in enumerate(item)])
        for lost in (0, 0.1, 0.25, 0.4):
            copy = [w for w in item if rng.random() >= lost]
            texts.append([x for w in copy for x in ([w, word()] if rng.random() < lost / 2 else [w])])
    texts = [[word() for _ in range(rng.randrange(40))] + t + [word() for _ in range(rng.randrange(40))] for t in texts]
    numbers = {w: np.uint64(k + 1) for k, w in enumerate({w for t in texts + items for w in t})}
    pairs = [(d, i) for d in range(len(texts)) for i in range(len(items)) if texts[d]]
    aligned = local_alignments([np.array([numbers[w] for w in items[i]]) for _, i in pairs],
                               [np.array([numbers[w] for w in texts[d]]) for d, _ in pairs])
    want = {p for p, (equal, *_) in zip(pairs, aligned) if equal >= max(2, benchmark_leaks.MIN_COVERAGE * len(items[p[1]]))}
    docs = odd_docs(spark, [(d, " ".join(t)) for d, t in enumerate(texts)])
    found = benchmark_leaks.with_leaks(docs, spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    got = {(r.doc_id, x.item_id) for r in found.collect() for x in r.leaks}
    assert len(want) > 70 and got == want


def test_license_spans(spark):
    text = "some é words\nReleased under the MIT License. more words"
    rows = [(1, text), (2, "a license to write under the sun"), (3, None), (4, "")]
    found = {r.doc_id: r.licenses for r in with_licenses(odd_docs(spark, rows)).collect()}
    (one,) = found[1]
    assert one.license == "MIT" and one.coverage == 1
    assert text.encode()[one.start:one.end] == b"Released under the MIT License."
    assert not (found[2] or found[3] or found[4])


def test_every_place_of_a_repeated_notice_is_listed(spark):
    notice, edited = "Released under the MIT License.", "Released under the new MIT License."
    texts = [f"{notice} some code {edited}\n{notice}{notice} more code " + "word " * 500 + notice, f"{notice}\n" * 3_000]
    found = {r.doc_id: r.licenses for r in with_licenses(odd_docs(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        want = [m.span() for m in re.finditer("Released under the (new )?MIT License.", text)]
        assert [(x.start, x.end) for x in found[i] if x.template == 0] == want


def test_notices_edited_up_to_the_coverage_limit_are_found(spark):
    """Each template with as many words changed as the limit allows, evenly spread, and short ones with any word missing."""
    rows = []
    for number, (_, text) in enumerate(TEMPLATES):
        parts = re.findall(r"\w+|[^\w\s]+", text)
        edits = int(len(parts) * (1 - MIN_COVERAGE) + 1e-9)
        changed = {(2 * k + 1) * len(parts) // (2 * edits) for k in range(edits)}
        rows.append((number, " ".join("other" if i in changed else w for i, w in enumerate(parts))))
        if edits == 1:
            rows += [(number, " ".join(parts[:i] + parts[i + 1:])) for i in range(len(parts))]
    found = with_licenses(odd_docs(spark, rows)).collect()
    assert len(found) == len(rows)
    assert [r.text for r in found if r.doc_id not in {x.template for x in r.licenses}] == []


def test_field_on_marked_texts_it_has_not_seen():
    """Made-up numbers and addresses in sentences that differ from the training examples; most are not well-formed."""
    rng = random.Random(12)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    name = lambda: "".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randrange(3, 8)))
    make = {"card": lambda: f"4{digits(3)} {digits(4)} {digits(4)} {digits(4)}", "phone": lambda: f"+{rng.randrange(1, 90)} {digits(3)} {digits(3)} {digits(4)}",
            "email": lambda: f"{name()}.{name()}@{name()}.example.com", "ip": lambda: ".".join(str(rng.randrange(1, 255)) for _ in range(4))}
    frames = ["please note {} for later use", "we saw {} in the report today", "the last entry was {}, then nothing"]
    clean = ["about {} people came on day {}", "chapter {} has {} pages", "it rose by {}.{} percent"]
    wanted = found = right = 0
    weights = personal_data.train()
    for k in range(400):
        kind = rng.choice(personal_data.KINDS)
        inner = make[kind]()
        text = rng.choice(frames).format(inner) if k % 2 else rng.choice(clean).format(rng.randrange(1, 2000), rng.randrange(1, 90))
        start = text.find(inner)
        spans, features = personal_data._features(text)
        (labels,) = personal_data.best_labels([features], *weights)
        marked = [personal_data.LABELS[n] for n in labels]
        inside = [m.partition("-")[2] if s >= start >= 0 and e <= start + len(inner) else "" for (s, e), m in zip(spans, marked)]
        hit = kind in inside
        wanted += k % 2
        found += any(m != "O" for m in marked)
        right += bool(k % 2) and hit
    assert right >= 0.9 * wanted and right >= 0.9 * found
