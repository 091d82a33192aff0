"""Corpus operators on small tables, against brute force, exact round trips and planted cases.

All texts, labels, insults, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import (
    class_ngrams,
    exact_duplicates,
    language_id,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, component_id string, kept string, score string"
WORDS = ["".join(random.Random(i).choices("abcdeghilmnorstu", k=2 + i % 7)) for i in range(600)]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, odd texts, NULLs and columns named like results."""
    texts = [prose(i, 60 + i) for i in range(30)]
    texts += [texts[0], texts[0], texts[1] + " more", "new " + texts[1], texts[2].upper()]
    texts += [None, "", " \n\t", "one", "one", "one two", " ", "x" * 50_000, "the end " * 3_000, "<|endoftext|> Ça Σ́"]
    found = [(i, t, ("en", "fr", None)[i % 3], ("big", "big", "small", None)[i % 4], "a", "b", "c") for i, t in enumerate(texts)]
    return [*found, (None, texts[0], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def tokens(text: str | None) -> list[str]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, width):
    sets = {}
    for doc, text, *_ in rows:
        words = tokens(text)
        if doc is not None:
            sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width).collect()}
    assert len(got) == len(rows) and got[None].kept and got[None].component_id is None
    for i in sets:
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(sets[i]), component[i], component[i] == i)
    kept = near_duplicates.drop_near_duplicates(docs, width)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None} | {i for i in sets if component[i] == i}


def test_near_copies_among_many_texts_with_one_passage_are_all_found(spark):
    """All texts are 79 % alike; text 300 + i also shares seven of its own words with text 20 * i, which makes 80 %."""
    passage = prose(1, 380)
    own = [prose(1_000 + i, 50) for i in range(312)]
    for i in range(12):
        own[300 + i] = " ".join([*own[20 * i].split()[:7], *own[300 + i].split()[7:]])
    docs = spark.createDataFrame([(i, f"{passage} {text}") for i, text in enumerate(own)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: i if i < 300 else 20 * (i - 300) for i in range(len(own))}


def test_exact_duplicates_keep_the_largest_id(docs, rows):
    groups: dict[str, list] = {}
    for doc, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc)
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        same = groups[r.text or ""]
        largest = max(i for i in same if i is not None)
        assert (r.keep_id, r.group_size, r.kept) == (largest, len(same), r.doc_id == largest)
    assert exact_duplicates.drop_exact_duplicates(docs).count() == len(groups)


def test_repeated_rows_leave_one_copy_with_its_own_columns(spark):
    rows = [(1, "a text", "x", 7), (1, "a text", "x", 7), (None, "other", "y", 8), (None, "other", "y", 8), (2, "third", "z", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, group_size long")
    kept = exact_duplicates.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(set(rows), key=repr)


def best_fit_sequences(lengths: list[int], capacity: int) -> int:
    """How many sequences plain best-fit decreasing needs, which bin completion must not exceed."""
    room: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, r in enumerate(room) if r >= n]
        if fitting:
            room[min(fitting, key=room.__getitem__)] -= n
        else:
            room.append(capacity - n)
    return len(room)


def test_packing_is_an_exact_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack_documents(docs, path, capacity=256, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces: dict = {}
    for r in sorted(got, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.piece)):
        assert r.start == len(pieces.setdefault(r.doc_id, [])) and len(r.ids) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id] += r.ids
    assert pieces == {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for d, t, *_ in rows}
    ends: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= best_fit_sequences([r.length for r in got], 256)


def test_words_have_the_tokenizers_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), random.Random(2)
    letters = "aeinrstAEß" + "éüñçÉÜ" + "\u0301" + "中ıŉ" + "019" + ".,;:!?#$%&*)" + "'-<|_" + "…"
    words = {"".join(rng.choices(letters[: rng.choice([10, 16, 28, 40])], k=rng.randrange(1, 12))) for _ in range(20_000)}
    words |= {"it's", "don't.", "x<|endoftext|>y", "<|ENDOFTEXT|>", "(word)", "Word...", "ÿ", "ß,", "\u212a", "\u212b", "İ"}
    known = packing.WordTokens(path)
    assert known.merges is not None
    for word in words:
        assert np.frombuffer(known[word.encode()], "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_mixing_meets_its_weights(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "'some text' text", "if(id % 3 = 0, 'big', concat('s', id % 5)) source")
    got = {r.source: r["count"] for r in mixing.mix_sources(docs, {"big": 0.1}).groupBy("source").count().collect()}
    assert sum(got.values()) == pytest.approx(20_000, rel=0.03) and got["big"] == pytest.approx(2_000, rel=0.1)
    assert mixing.mix_sources(docs, {"big": 0.1}).groupBy("source").count().collect()
    steps = mixing.poisson_steps(1.7)
    assert steps[2] == pytest.approx(math.exp(-1.7) * (1 + 1.7 + 1.7**2 / 2)) and steps[-1] == pytest.approx(1)
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"big": 1.5})


def test_toxic_documents_are_told_from_ordinary_ones(spark):
    texts = [prose(i, 80) + (" you zonkhead, what a grubblefix " if i % 4 == 0 else " you are kind ") + prose(-i, 40) for i in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    held_out = [r for r in toxicity.toxicity_scores(docs, labels).collect() if r.held_out]
    assert len(held_out) > 100 and sum(r.predicted == (r.doc_id % 4 == 0) for r in held_out) >= 0.97 * len(held_out)


def test_language_profiles_predict_held_out_documents(spark):
    other = str.maketrans("aeiou", "åéîøü")
    rows = [(i, prose(i, 60).translate(other) if i % 2 else prose(i, 60), "xx" if i % 2 else "en") for i in range(200)]
    rows += [(900, None, "en"), (901, "12 34!", "en")]
    rows += [(i, "".join(random.Random(i).choices("\U00020001\U00020002\U00030003\U00020004", k=50)), "zz") for i in range(300, 340)]
    got = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows if i < 900) and got[900].lang_pred == got[901].lang_pred == "und"


def test_base_scores_equal_counts_by_hand(docs, rows):
    train = Counter(w for d, t, *_ in rows if d is not None and zlib.crc32(str(d).encode()) % 5 != 1 for w in [*tokens(t), None])
    n, v = sum(train.values()), len(train)
    for frequent in (50, 100_000):  # most words are then looked up by the join, or none
        got = {r.doc_id: r for r in class_ngrams.score_texts(docs, frequent).collect()}
        assert len(got) == len(rows)
        for doc, text, *_ in rows:
            own = [*tokens(text), None]
            assert got[doc].base_score == pytest.approx(sum(math.log10((train[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))
            assert (got[doc].n_tokens, got[doc].n_known, got[doc].train_tokens) == (len(own), sum(w in train for w in own), n)


def test_exchange_puts_words_that_follow_alike_together():
    pairs = np.zeros((9, 9))
    for a in range(1, 9):  # odd units are followed by even ones and the other way round
        for b in range(1, 9):
            pairs[a, b] = 50 if (a + b) % 2 else 1
    pairs[0, 1:] = pairs[1:, 0] = 5
    found = class_ngrams.exchange_classes(pairs, classes=3)
    assert len(set(found[1::2])) == len(set(found[2::2])) == 1 and found[1] != found[2]


def test_rare_words_get_their_class_by_their_own_use(spark):
    """Two kinds of words take turns; all end alike, and the rare ones occur three times each."""
    rng = random.Random(3)
    kinds = [[f"{kind}{i}zz" for i in range(250)] for kind in "nv"]
    rare = [[f"{kind}{i}zz" for i in range(1_000, 1_300)] for kind in "nv"]
    uses = [rng.choices(common, k=12_000) + 3 * own for common, own in zip(kinds, rare)]
    for words in uses:
        rng.shuffle(words)
    turns = [word for pair in zip(*uses) for word in pair]
    learned = (i for i in range(10_000) if zlib.crc32(str(i).encode()) % 5 != 1)
    texts = [(next(learned), " ".join(turns[at : at + 100])) for at in range(0, len(turns), 100)]
    docs = class_ngrams.texts_as_keys(spark.createDataFrame(texts, "doc_id long, text string"))
    words, _ = class_ngrams.word_classes(docs.where("learned"))
    found = {r["key"]: r["class"] for r in words.collect()}
    nouns, verbs = (Counter(found[class_ngrams.word_key(w.encode())] for w in own) for own in rare)
    apart = sum(max(nouns[c], verbs[c]) for c in nouns | verbs)
    assert found[class_ngrams.END] == 0 and nouns[0] == verbs[0] == 0 and apart >= 0.95 * 600


def test_rules_measure_and_judge(spark):
    repeated = "a b c d e f g h " * 2 + "i j k l"
    texts = [repeated, "same line\nsame line\n\n\nother é", None, prose(1, 50), prose(2, 50).upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = quality_rules.rule_ledger(docs)
    got = {r.doc_id: r for r in quality_rules.apply_policy(ledger, "2").collect()}
    assert (got[0].n_words, got[0].n_repeat_words) == (20, 16) and got[0].base_failed
    assert (got[1].n_words, got[1].n_dup_lines, got[1].word_chars) == (6, 1, 22)
    assert got[2].n_words == 0 and not got[2].kept and got[3].kept and not got[4].kept and not got[4].base_failed
    report = {r.rule: r for r in quality_rules.ablation(ledger, "2").collect()}
    assert report["capitals"].failed_only_this == 1 and report["few_words"].failed == 2


def test_urls_follow_the_longest_rule_and_else_the_model(spark):
    rules = (("org/", "allow"), ("bad.org/x", "block"), ("net/", "block"))
    urls = [f"http://good{i}.org/garden/{i}" for i in range(60)] + [f"http://spam{i}.net/casino/{i}" for i in range(60)]
    urls += ["HTTP://A.Bad.ORG/x?q", "http://bad.org/y", "http://org", None, "no scheme", "http://good.com/garden/7", "http://spam.com/casino/7"]
    got = [r for r in url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()]
    last = [(r.host, r.rule, r.verdict) for r in sorted(got, key=lambda r: r.page_id)[120:]]
    assert last[0] == ("a.bad.org", "bad.org/x", "block") and last[1] == ("bad.org", "org/", "allow")
    assert last[2][:2] == ("org", None) and last[3][:2] == last[4][:2] == ("", None)
    assert last[5][2] == "allow" and last[6][2] == "block"


def test_personal_data_patterns_equal_plain_expressions():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    maker = random.Random(5)
    for _ in range(3_000):
        text = "".join(maker.choices("a1@.+- 25(", k=40))
        want = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        want += [(m.start(), 1, m.end()) for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.pattern_spans(text) if s[1] < 2] == sorted(want)


def test_the_model_adds_phone_numbers_without_a_plus_sign(spark):
    texts = [f"call +1 ({200 + i}) 555-{1000 + i} or see version {i % 9}.0 of it" for i in range(300)]
    texts += ["call 1 (415) 555-1234 now", None, "nothing here"]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0].spans == got[0].base_spans == "phone:5:22" and got[0].n_phone == 1
    assert (got[300].n_phone, got[300].base_spans, got[300].spans) == (0, "", "phone:5:21")
    assert got[301].spans == got[302].spans == ""


def test_long_lists_of_numbers_take_linear_time():
    weights = personal_data.trained_weights([f"+1 ({200 + i}) 555-{1000 + i}" for i in range(20)])
    text = " ".join(f"(415) 555-{1000 + i % 9000}" if i % 3 else f"+1 415 555 {1000 + i % 9000};" for i in range(5_000))
    started = time.monotonic()
    base, found = personal_data.all_spans(text, weights)
    assert set(base) <= set(found) and time.monotonic() - started < 30
    for (_, _, end), (start, _, _) in zip(found, found[1:]):
        assert end <= start


def test_url_models_read_queries(spark):
    rules = (("org/", "allow"), ("net/", "block"))
    urls = [f"http://a.org/{i}?topic=garden{i}" for i in range(80)] + [f"http://a.net/{i}?topic=casino{i}" for i in range(80)]
    urls += ["http://a.com/1?topic=garden", "http://a.com/1?topic=casino"]
    got = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    assert [r.verdict for r in got.where("page_id >= 160").orderBy("page_id").collect()] == ["allow", "block"]


def test_empty_tables_give_empty_results(spark, docs):
    empty = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [
        near_duplicates.near_duplicates(empty), exact_duplicates.exact_duplicates(empty), mixing.mix_sources(empty, {"a": 0.5}),
        packing.pack_documents(empty, path), toxicity.toxicity_scores(empty, labels), language_id.identify_languages(empty),
        class_ngrams.score_texts(empty), quality_rules.rule_ledger(empty), personal_data.find_personal_data(empty),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), (("org/", "allow"),)),
    ]
    assert [r.count() for r in results] == [0] * 10
