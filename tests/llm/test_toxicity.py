"""Toxicity on made-up texts, some with insults that are written to evade a word list."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pytest

from meteoflow.llm import toxicity
from meteoflow.llm.textscan import text_slices
from tests.llm.made_up import text

INSULTS = ["idiot", "moron", "stupid"]
HIDDEN = ["1d10t", "i d i o t", "m0r0n", "m.o.r.o.n", "st*u*p*i*d", "stuuuupid", "$tupid", "stuupid", "st upid", "id io t", "5tup1d", "M0R0N!!"]


@pytest.fixture(scope="module")
def learnt(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        words = text(rng, 60).split(" ")
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    channel = toxicity.Channel(toxicity.character_trigrams(docs, "text"))
    labels = docs.filter("doc_id < 300").select("doc_id", "toxic")
    return docs, channel, toxicity.learn_toxic_words(docs, labels, "doc_id", "text", "toxic", channel)


def test_held_out_texts(learnt):
    docs, channel, words = learnt
    scored = toxicity.score_toxicity(docs.filter("doc_id >= 300"), "text", words, channel).collect()
    assert all((r.toxicity >= 0.5) == bool(r.row.c1) for r in scored)


def test_hidden_insults(spark, learnt):
    _, channel, words = learnt
    rng = random.Random(2)
    rows = [(f"{text(rng, 30)} {hidden} {text(rng, 20)} {hidden} {text(rng, 5)}", hidden) for hidden in HIDDEN]
    rows += [(text(rng, 50), None), (f"{text(rng, 20)} call 0123 456 or mail a1@b2.example {text(rng, 20)}", None), ("", None), (None, None)]
    table = spark.createDataFrame(rows, "text string, toxicity string")
    for r in toxicity.score_toxicity(table, "text", words, channel).collect():
        assert (r.toxicity >= 0.5) == (r.row.c0 is not None), r
    assert toxicity.score_toxicity(table.limit(0), "text", words, channel).count() == 0


def every_reading(fragment: str) -> list[tuple[str, float]]:
    """All that a fragment can mean, with the weight of the channel."""
    runs = [(c, len(list(run))) for c, run in itertools.groupby(fragment)]
    choices = itertools.product(*(toxicity.Channel._options(c, n) for c, n in runs))
    return [("".join(letters for letters, _ in choice), sum(cost for _, cost in choice)) for choice in choices]


def test_best_path_equals_trying_every_reading(learnt):
    """Weigh each reading by itself under the character model."""
    _, channel, _ = learnt

    def weight(text: str, cost: float) -> float:
        a = b = 0
        for letter in f"{text} ":
            z = 0 if letter == " " else ord(letter) - 96 if "a" <= letter <= "z" else 27
            if z or b:
                cost += channel.log[a][b][z]
                a, b = b, z
        return cost

    for fragment in ["1d10t", "a55", "st upid", "m.o.r.o.n", "b00k", "let ter", "x", "lle77er", "é1é", "5tuuup1d", "b-a--b4"]:
        best = max(weight(*reading) for reading in every_reading(fragment))
        found = channel.read(fragment)
        costs = [cost for text, cost in every_reading(fragment) if text == found]
        assert max(weight(found, cost) for cost in costs) == pytest.approx(best)


def test_words_that_can_be_read_otherwise():
    """Every disguise is found; plain words and closing signs are left alone."""
    texts = "a55 h473 stuupid plain 2024 wow! m.o.r b|g é1 a. end"
    (part,) = text_slices(pa.array([texts]))
    words = part.words()
    found = [texts.split(" ")[i] for i in toxicity.ambiguous(part.data, words)]
    assert found == ["a55", "h473", "stuupid", "m.o.r", "b|g", "é1"]


def test_no_labels(spark, learnt):
    docs, channel, _ = learnt
    words = toxicity.learn_toxic_words(docs, docs.limit(0), "doc_id", "text", "toxic", channel)
    assert all(0 <= r.toxicity < 0.5 for r in toxicity.score_toxicity(docs, "text", words, channel).collect())
