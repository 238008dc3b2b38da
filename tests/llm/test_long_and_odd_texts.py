"""Corpus operators on very long texts and unusual values.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time

import pytest

from carteira.llm import secrets, surrogates, toxicity

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def replaced(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row["text"] for row in surrogates.replace_personal_data(table, b"key").orderBy("doc_id").collect()]


def test_surrogates_of_unusual_values(spark):
    texts = ["in 2024 build 01.2.3.4 and 1.2.3.4", "8.8.8.8", "+4915112345678", "Dr 王伟 spoke", "then Maria Lindqvist left, said Lindqvist", "Dr Ö and Mr Å"]
    found = replaced(spark, texts)
    first, second = found[0].removeprefix("in 2024 build ").split(" and ")
    assert first == second not in ("1.2.3.4", "01.2.3.4")
    assert found[1] != "8.8.8.8" and found[1].count(".") == 3
    assert found[2].startswith("+49") and len(found[2]) == len(texts[2]) and found[2] != texts[2]
    assert "王伟" not in found[3] and len(found[3]) == len(texts[3]) and found[3][3:5].isalpha()
    assert "Lindqvist" not in found[4] and found[4].split(" left")[0].split(" ")[-1] == found[4].split(" ")[-1]


def test_no_value_is_its_own_surrogate():
    for kind, values in {"name": ["王", "Q", "Bo", "Ωδ", "שרה"], "ip": ["10.0.0.1", "1.1.1.1"], "phone": ["+1 202 555 0101"]}.items():
        for value in values:
            assert all(surrogates.surrogate(kind, value, str(number).encode()) != value for number in range(300))
    every = {surrogates.same_shape(f"{a}{b}", b"k") for a in range(10) for b in "abcdefghijklmnopqrstuvwxyz"}
    assert len(every) == 260


@pytest.mark.parametrize("text", ["aws_secret_access_key = wJalrXUtnFEMIqK7MDENGbPxRfiCYzEXMPLKEYab", "DB_PASSWORD=p@ssW!9x#Qz7Lm", "dbPassword: p@ssW!9x#Qz7Lm"])
def test_secrets_under_prefixed_names(text):
    assert [span["kind"] for span in secrets.secret_spans(text, secrets.word_ranks(WORDS), 10.0)] == ["credential"]


def test_long_clean_texts_are_not_toxic():
    chance = random.Random(7)
    words = [f"n{number}" for number in range(400)]

    def sentence() -> str:
        return " ".join(chance.choices(words, k=9))

    def document(toxic: bool) -> str:
        said = [sentence() for _ in range(8)]
        return ". ".join([*said[:4], f"you {'vile' if toxic else 'n1'} {said[4]}", *said[5:]])

    model = toxicity.train((document(number % 4 == 0).encode(), int(number % 4 == 0)) for number in range(2_000))
    long = ". ".join(sentence() for _ in range(12_000))
    assert model.judge(long.encode())[0] < 0.7
    assert sum(model.judge(document(True).encode())[0] >= 0.7 for _ in range(100)) > 90
    marked = f"{long}. Ü you vile fool, vile you. {long}"
    found = model.judge(marked.encode())[1]
    assert any("vile" in marked[span["start"] : span["end"]] for span in found)


def test_sentences_are_drawn_from_the_whole_text():
    text = b". ".join(b"sentence %d" % number for number in range(10_000))
    drawn = toxicity.drawn_sentences(text, 4_000)
    assert len(drawn) < 8_000 and b"sentence 0" in drawn and b"sentence 99" in drawn
    assert toxicity.drawn_sentences(b"A. b", 4_000) == b"A. b"


@pytest.mark.parametrize("name", ["secrets", "surrogates", "toxicity"])
def test_time_grows_with_the_length(name):
    ranks = secrets.word_ranks(WORDS)
    model = toxicity.SentenceModel({b"vile": 9.0}, {}, 0.0)
    work = {
        "secrets": (lambda text: secrets.secret_spans(text, ranks, 10.0), "auth: changeme, "),
        "surrogates": (surrogates.entities, "ann@mail.example.com or +1 202 555 0101, "),
        "toxicity": (lambda text: model.judge(text.encode()), "Vile é. "),
    }
    find, unit = work[name]

    def seconds(size: int) -> float:
        start = time.process_time()
        find(unit * (size // len(unit)))
        return time.process_time() - start

    seconds(10_000)
    assert seconds(800_000) < 8 * max(seconds(200_000), 0.05)
