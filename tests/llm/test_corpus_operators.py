"""Corpus operators against brute force on small, odd tables.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import unicodedata
from collections import Counter, defaultdict
from functools import cached_property

import numpy as np
import pytest
from tokenizers import Tokenizer

from carteira.llm import chat, decontamination, exact_dedup, language_model, packing, secrets, simhash, surrogates, toxicity, warc

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, keep_id string, fingerprint int, _slice string"


def docs_of(spark, texts):
    """A table with these texts and columns whose names operators use inside; ids count from 0."""
    return spark.createDataFrame([(at, text, "x", 1, None) for at, text in enumerate(texts)], DOCS)


ODD = [None, "", " \n ", "one", "one", "one\ttwo  three", "one two three", "ÉTÉ é x", "long " * 30_000, "x" * 100_000, "a\0b", "<|endoftext|> end", "don't 12ab  !!"]


def test_exact_copies(spark):
    rows = [(5, "a b"), (3, "a  b"), (3, "a\nb"), (None, "a b"), (None, "alone"), (7, None), (2, ""), (9, "c")]
    found = exact_dedup.find_exact_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), fan_in=2).collect()
    assert len(found) == len(rows)
    groups = {row["text_sha256"]: (row["keep_id"], row["group_size"]) for row in found}
    assert groups[hashlib.sha256(b"a b").hexdigest()] == (3, 4)
    assert groups[hashlib.sha256(b"").hexdigest()] == (2, 2)
    assert groups[hashlib.sha256(b"alone").hexdigest()] == (None, 1)
    assert sum(row["kept"] for row in found) == 4
    assert exact_dedup.find_exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = docs_of(spark, ["a", "b", "a"])
    assert sorted(row["doc_id"] for row in exact_dedup.drop_exact_copies(docs).collect()) == [0, 1]
    left = exact_dedup.drop_exact_copies(spark.createDataFrame([*rows, (5, "unique")], "doc_id long, text string")).select("doc_id", "text").collect()
    assert sorted((row["doc_id"] or 0, re.sub(r"\s+", " ", row["text"] or "")) for row in left) == [(0, "alone"), (2, ""), (3, "a b"), (5, "unique"), (9, "c")]


@pytest.fixture
def small_batches(spark):
    """Rows reach Python five at a time, so that small tables fill several batches."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "5")
    yield
    spark.conf.set(setting, before)


def test_dropping_copies_from_partitions_of_several_batches(spark, small_batches):
    docs = docs_of(spark, [f"text {at % 30}" for at in range(100)]).coalesce(2)
    assert sorted(row["doc_id"] for row in exact_dedup.drop_exact_copies(docs).collect()) == list(range(30))


def test_copies_in_runs_of_several_batches(spark, small_batches):
    docs = docs_of(spark, [f"text {at % 30}" for at in range(100)]).repartition(5)
    found = exact_dedup.find_exact_copies(docs, fan_in=2).collect()
    assert sorted((row["doc_id"], row["keep_id"], row["group_size"], row["kept"]) for row in found) == [(at, at % 30, 4 if at % 30 < 10 else 3, at < 30) for at in range(100)]


def brute_components(prints: dict[int, int]) -> dict[int, int]:
    root = {node: node for node in prints}

    def top(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {node: top(node) for node in prints}


@pytest.mark.parametrize("crowd", [64, 0])
def test_links_join_all_fingerprints_within_two_bits(spark, crowd):
    chance = random.Random(4)
    values = {0, 1, 3, (1 << 64) - 1}
    for _ in range(12):
        value = chance.getrandbits(64)
        for _ in range(25):
            values.add(value)
            for bit in chance.sample(range(64), chance.randint(1, 3)):
                value ^= 1 << bit
    prints = dict(enumerate(sorted(values)))
    signed = {at: value - (1 << 64) if value >> 63 else value for at, value in prints.items()}
    table = spark.createDataFrame([(value,) for value in signed.values()], "fingerprint long")
    found = {row["node"]: row["component"] for row in simhash.connected_components(simhash.link_fingerprints(table, crowd)).collect()}
    groups = {}
    for at, component in brute_components(prints).items():
        groups.setdefault(component, set()).add(signed[at])
    got = {}
    for value in signed.values():
        got.setdefault(found.get(value, value), set()).add(value)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, got.values()))


def test_near_copies_of_odd_texts(spark):
    found = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in simhash.find_near_copies(docs_of(spark, ODD)).collect()}
    assert len(found) == len(ODD) and found[0] == found[1] == found[2] == (0, 0)
    assert found[5] == found[6] and found[6][1] == 5 and found[3][1] == found[4][1] == 3
    assert simhash.drop_near_copies(docs_of(spark, [])).count() == 0


def test_packing_keeps_all_ids_in_order(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces = packing.token_pieces(docs_of(spark, ODD), VOCABULARY, 64).collect()
    for at, text in enumerate(ODD):
        own = sorted((row for row in pieces if row["doc_id"] == at), key=lambda row: row["piece"])
        ids = np.frombuffer(b"".join(row["ids"] for row in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(row["length"] == 64 for row in own[1:])
    placed = packing.pack_documents(docs_of(spark, ODD), VOCABULARY, 64).collect()
    ends = {}
    for row in sorted(placed, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 64
    assert packing.pack_documents(docs_of(spark, []), VOCABULARY).count() == 0


def test_two_smaller_pieces_replace_the_smallest():
    bins, offsets = packing.best_two_fit(np.array([60, 30, 25, 14]), 100, slack=0)
    assert len(set(bins[[0, 2, 3]])) == 1 and bins[1] != bins[0]
    assert sorted(offsets[[0, 2, 3]]) == [0, 60, 85]


def test_secret_spans_and_guess_costs(spark):
    texts = [None, "", 'password = "hunter2hunter2"', "AKIA" + "Q" * 16, "0123456789abcdef0", "passphrase is Xk9#vQ2!mZ7w", "password is changeme", "secret: short"]
    found = [row["secrets"] for row in secrets.find_secrets(docs_of(spark, texts), WORDS).orderBy("doc_id").collect()]
    assert [[secret["kind"] for secret in spans] for spans in found] == [[], [], ["assign"], ["access"], ["hex"], ["credential"], [], []]
    assert texts[5][found[5][0]["start"] : found[5][0]["end"]] == "Xk9#vQ2!mZ7w"
    ranks = secrets.word_ranks(WORDS)
    for easy, hard in (("password", "pxsqwzrd"), ("qwertyuiop", "qmxrwzuvop"), ("aaaaaaaaaa", "akxwqzumvd"), ("2024-11-05", "8391746205"), ("p@ssw0rd", "p@xsq0zd")):
        assert secrets.guess_cost(easy, ranks) < secrets.guess_cost(hard, ranks)


def test_archives_store_each_payload_once(spark, tmp_path):
    tricky = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nb"
    pages = [(4, "http://a.example/\r\nX: y", tricky), (2, None, tricky), (9, "u", None), (8, "u", ""), (None, "u", "é"), (1, "u", "alone"), (1, "u", "alone")]
    table = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, payload string")
    found = warc.archive_and_resolve(table, str(tmp_path)).collect()
    kinds = sorted((row["page_id"] or 0, row["record_type"], row["refers_to"], row["payload_bytes"]) for row in found)
    size = len(tricky.encode())
    assert kinds == [(0, "response", None, 2), (1, "response", None, 5), (1, "response", None, 5), (2, "response", None, size), (4, "revisit", 2, size), (8, "response", None, 0), (9, "revisit", 8, 0)]
    stored = {row["page_id"]: row["payload"] for row in warc.read_archives(spark, str(tmp_path / "deduplicated")).collect()}
    assert bytes(stored[2]) == tricky.encode() and stored[4] is None
    assert warc.archive_and_resolve(table.limit(0)).count() == 0


def test_benchmark_items_match_brute_force(spark):
    chance = random.Random(1)
    words = [f"w{n}" for n in range(300)]
    items = [" ".join(chance.choices(words, k=chance.randint(5, 40))) for _ in range(30)] + ["too short", "", None]
    docs = []
    for at in range(60):
        item = items[at % 30].split()
        if at % 3 == 1:
            item = item[1:] + ["extra"]
        if at % 3 == 2:
            item[len(item) // 2] = "changed"
        docs.append(" ".join([*chance.choices(words, k=at), *item, *chance.choices(words, k=20)]).upper().replace(" ", ", "))
    docs += [" ".join(item.split()[cut:]) for item in items[:30] for cut in (1, 2, 4)] + [" ".join(item.split()[:-1]) for item in items[:30]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.find_benchmark_items(docs_of(spark, [*docs, None, ""]), benchmark, part_bytes=1000).collect()}

    def shingles(tokens):
        return decontamination.Counter(tuple(tokens[at : at + 5]) for at in range(len(tokens) - 4))

    expected = set()
    for doc, text in enumerate(docs):
        tokens = re.findall(r"\w+", text.lower())
        for item, own in enumerate(items[:30]):
            size = len(own.split())
            if any(decontamination.weighted_similarity(shingles(tokens[at : at + size]), shingles(own.split())) >= 0.8 for at in range(max(1, len(tokens) - size + 1)) if len(tokens) >= 5):
                expected.add((doc, item))
    assert found == expected and len(found) >= 20
    assert len({doc for doc, _ in found if doc >= 60}) >= 20
    assert decontamination.drop_contaminated(docs_of(spark, [docs[0], "clean"]), benchmark).columns == DOCS.replace(",", "").split()[::2]


def test_benchmark_items_in_other_case_and_encoding_are_found(spark):
    item = "Él señaló que la canción – más allá del río – sonó después, größer und schöner; ПРИВЕТ мир"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [item.upper(), unicodedata.normalize("NFD", item), item.replace("–", ","), "nothing of it in these few words"]
    found = decontamination.find_benchmark_items(docs_of(spark, texts), benchmark).collect()
    assert sorted((row["doc_id"], row["similarity"]) for row in found) == [(0, 1.0), (1, 1.0), (2, 1.0)]


def test_toxic_sentences_are_found_from_document_labels(spark):
    chance = random.Random(2)
    neutral = [f"n{n}" for n in range(200)]

    def text(toxic):
        sentences = [" ".join(chance.choices(neutral, k=8)) for _ in range(12)]
        if toxic:
            sentences[chance.randrange(12)] += " " + chance.choice(["nasty", "vile"])
        return ". ".join(sentences)

    labels = [at % 4 == 0 for at in range(600)]
    texts = [text(label) for label in labels]
    docs = docs_of(spark, [*texts, None, ""])
    known = spark.createDataFrame([(at, int(label)) for at, label in enumerate(labels[:400])] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, toxicity.train_on_labels(docs, known)).orderBy("doc_id").collect()
    assert np.mean([(row["score"] >= 0.7) == label for row, label in zip(scored[400:600], labels[400:], strict=True)]) > 0.97
    assert scored[600]["score"] == scored[601]["score"] == 0
    for row in scored[400:600]:
        for sentence in row["sentences"]:
            assert re.search("nasty|vile", texts[row["doc_id"]][sentence["start"] : sentence["end"]])
    assert toxicity.score_documents(docs, toxicity.train_on_labels(docs, known.limit(0))).where("score > 0").isEmpty()


class BackoffAutomaton:
    """All of the model in memory: states for contexts, arcs for n-grams, failure arcs with backoff weights.

    ``words`` are the frequent words with the end token first, ``counts`` their
    training counts and ``grams`` the counts of longer n-grams.  An n-gram's
    parts are n-grams at least as frequent.  Its
    probability is its discounted relative frequency plus the context's left-over
    weight times the probability in the shorter context; single words have the
    add-half estimate over ``total`` tokens and ``distinct`` words.
    """

    def __init__(self, words: list[bytes], counts: list[int], grams: dict[tuple[int, ...], int], total: int, distinct: int):
        self.words, self.counts, self.grams, self.total, self.distinct = words, counts, grams, total, distinct

    def single(self, count: int) -> float:
        return (count + 0.5) / (self.total + 0.5 * (self.distinct + 1))

    @cached_property
    def numbers(self) -> dict[bytes, int]:
        return {word: number for number, word in enumerate(self.words)}

    @cached_property
    def arcs(self) -> tuple[list[dict[int, tuple[float, int]]], list[float], list[int]]:
        """Arcs (log-probability, next state) by state and word; backoff weights; failure targets."""
        count_of = {(number,): count for number, count in enumerate(self.counts)} | self.grams
        left: defaultdict[tuple[int, ...], float] = defaultdict(lambda: 1.0)
        for gram, count in self.grams.items():
            left[gram[:-1]] -= (count - language_model.DISCOUNT) / count_of[gram[:-1]]
        states = {(): 0} | {context: number for number, context in enumerate(sorted(left, key=lambda context: (len(context), context)), 1)}

        def state(context: tuple[int, ...]) -> int:
            while context not in states:
                context = context[1:]
            return states[context]

        probability = {(number,): self.single(count) for number, count in enumerate(self.counts)}
        arcs: list[dict[int, tuple[float, int]]] = [{} for _ in states]
        for gram in sorted(count_of, key=len):
            if len(gram) > 1:
                probability[gram] = (count_of[gram] - language_model.DISCOUNT) / count_of[gram[:-1]] + left[gram[:-1]] * probability[gram[1:]]
            arcs[states[gram[:-1]]][gram[-1]] = math.log10(probability[gram]), state(gram[-2:])
        backoff = [0.0] + [math.log10(max(left[context], 1e-9)) for context in states if context]
        return arcs, backoff, [0] + [state(context[1:]) for context in states if context]

    def walk(self, words: list[bytes]) -> float:
        """Log-probability of the words; those without an arc of their own count as unseen."""
        arcs, backoff, failure = self.arcs
        state, score = self.start, 0.0
        for word in words:
            number = self.numbers.get(word)
            while state and number not in arcs[state]:
                score += backoff[state]
                state = failure[state]
            step, state = arcs[state].get(number, (math.log10(self.single(0)), 0))
            score += step
        return score

    @cached_property
    def start(self) -> int:
        """The state after an end token, in which every text begins."""
        return self.arcs[0][0][0][1]


def test_automaton_probabilities_sum_to_one():
    words, counts = [language_model.END, b"a", b"b"], [4, 6, 5]
    grams = {(1, 2): 4, (0, 1): 3, (2, 1): 2, (0, 1, 2): 2}
    model = BackoffAutomaton(words, counts, grams, total=15, distinct=3)
    arcs, backoff, failure = model.arcs
    for state in range(len(arcs)):
        total = model.single(0)
        at, cost = state, 0.0
        while at:
            cost, at = cost + backoff[at], failure[at]
        total *= 10**cost
        for word in range(3):
            at, cost = state, 0.0
            while word not in arcs[at]:
                cost, at = cost + backoff[at], failure[at]
            total += 10 ** (cost + arcs[at][word][0])
        assert total == pytest.approx(1)


def test_likelihood_prefers_seen_phrases(spark):
    from pyspark.sql import functions as F

    texts = ["the cat sat on the mat"] * 50 + ["mat the on sat cat the", "the cat sat on the mat", "Zebra", None, ""]
    scored = language_model.score_texts(docs_of(spark, texts), F.col("doc_id") < 50).orderBy("doc_id").collect()
    shuffled, phrase, unknown, null, empty = scored[50:]
    assert phrase["score"] > phrase["base_score"] == pytest.approx(shuffled["base_score"])
    assert phrase["score"] > shuffled["score"]
    assert (unknown["n_tokens"], unknown["n_known"], unknown["train_tokens"]) == (2, 1, 350)
    assert null["score"] == empty["score"] and null["n_tokens"] == 1
    assert language_model.score_texts(docs_of(spark, []), F.lit(True)).count() == 0


def test_likelihood_matches_an_automaton_in_memory(spark, monkeypatch):
    from pyspark.sql import functions as F

    chance = random.Random(8)
    vocabulary = [f"w{n}" for n in range(60)]
    texts = [" ".join(chance.choices(vocabulary, [1 / (n + 1) for n in range(60)], k=chance.randint(0, 30))) for _ in range(400)]
    split = [language_model.tokens(text.encode()) for text in texts]
    counts = Counter(tuple(([language_model.END] * (size > 1) + words)[at : at + size]) for words in split[:300] for size in (1, 2, 3) for at in range(len(words) + (size > 1) - size + 1))
    words = [language_model.END, *sorted({gram[0] for gram in counts if len(gram) == 1} - {language_model.END})]
    number = {word: at for at, word in enumerate(words)}
    grams = {tuple(map(number.get, gram)): count for gram, count in counts.items() if len(gram) > 1 and count >= 2}
    model = BackoffAutomaton(words, [counts[word,] for word in words], grams, sum(map(len, split[:300])), len(words))
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 500)
    scored = language_model.score_texts(docs_of(spark, texts).repartition(3), F.col("doc_id") < 300).orderBy("doc_id").collect()
    assert [row["score"] for row in scored] == pytest.approx([model.walk(words) for words in split])


def test_rare_phrases_count_in_a_large_corpus(spark):
    from pyspark.sql import functions as F

    texts = ["to and fro " * 100_000] * 3 + ["red green blue", "blue green red"] * 2 + ["red green", "green green"]
    scored = language_model.score_texts(docs_of(spark, texts), F.col("doc_id") < 7).orderBy("doc_id").collect()
    assert scored[7]["base_score"] == pytest.approx(scored[8]["base_score"], abs=1)
    assert scored[7]["score"] > scored[8]["score"] + 2


def test_rows_are_dropped_by_their_own_text_not_by_id(spark):
    long = " ".join(f"w{n}" for n in range(200))
    rows = [(-3, long), (5, long.upper()), (None, long), (5, "quite another text"), (None, "a third text of its own"), (7, "said twice by one"), (7, "said twice by one"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def left(frame):
        return sorted(map(tuple, frame.collect()), key=repr)

    assert left(simhash.drop_near_copies(docs)) == sorted([rows[0], *rows[3:6], rows[7]], key=repr)
    benchmark = spark.createDataFrame([(1, long), (2, "said twice by one person")], "item_id long, text string")
    assert left(decontamination.drop_contaminated(docs, benchmark, part_bytes=500)) == sorted(rows[3:], key=repr)
    chance = random.Random(3)
    known = [(at, " ".join(chance.choices([f"n{n}" for n in range(50)], k=9)) + " vile" * (at % 3 == 0)) for at in range(10, 310)]
    labels = spark.createDataFrame([(at, int(at % 3 == 0)) for at, _ in known], "doc_id long, toxic int")
    extra = [(1, "n1 n2 vile"), (1, "n1 n2 n3"), (None, "n4 vile"), (None, "n4 n5")]
    passed = toxicity.drop_toxic(spark.createDataFrame([*known, *extra], "doc_id long, text string"), labels)
    assert left(passed.where("doc_id is null or doc_id = 1")) == sorted([extra[1], extra[3]], key=repr)


def test_surrogates_keep_type_format_and_identity(spark):
    texts = ["Write to Ana.Lee@mail.example.com or call +1 (017) 555-7713.", "ana.lee@mail.example.com from 10.1.2.3; card 4111-1111-1111-1111", "Mrs. Emma Keller left. Keller, 8.8.8.8", None, "nothing here"]
    rows = surrogates.replace_personal_data(docs_of(spark, texts), b"key").orderBy("doc_id").collect()
    mail = [re.search(r"\S+@\S+\w", row["text"])[0] for row in rows[:2]]
    assert mail[0] == mail[1] != "ana.lee@mail.example.com"
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.", rows[0]["text"]) and "555-7713" not in rows[0]["text"]
    card = re.search(r"4\d{3}-\d{4}-\d{4}-\d{4}", rows[1]["text"])[0].replace("-", "")
    assert surrogates.check_digit(card[:-1]) == int(card[-1]) and " 10." in rows[1]["text"]
    given, family = re.match(r"Mrs\. (\w+) (\w+) left", rows[2]["text"]).groups()
    assert given in surrogates.GIVEN_NAMES[1] and given != "Emma" and f". {family}, " in rows[2]["text"] and family != "Keller"
    assert [row["text"] for row in rows[3:]] == ["", "nothing here"]
    values = [surrogates.same_shape(f"{a}{b}", b"k") for a in range(10) for b in "abcdefghij"]
    assert len(set(values)) == 100


def test_every_speaker_becomes_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 300, "ann", "Bye"), (2, None, None, "?"), (2, None, None, "?"), (None, 1, "cy", "x")]
    table = spark.createDataFrame([(*turn, "x") for turn in turns], "conv_id long, turn long, role string, text string, speaker string")
    rows = {(row["conv_id"], row["speaker"], row["part"]): row for row in chat.rotate_perspectives(table, part_turns=3).collect()}
    assert set(rows) == {(1, "ann", 0), (1, "bob", 0), (1, "ann", 1), (1, "bob", 1), (2, "unknown", 0), (None, "cy", 0)}
    assert rows[2, "unknown", 0]["text"].count("?<|im_end|>") == 2
    ann, bob = rows[1, "ann", 0], rows[1, "bob", 0]
    assert ann["text"] == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi <| im_end|><|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n"
    assert [ann["text"][span["start"] : span["end"]] for span in ann["learn"]] == ["Hi <| im_end|><|im_end|>"]
    assert [bob["text"][span["start"] : span["end"]] for span in bob["learn"]] == ["<|im_end|>"]
