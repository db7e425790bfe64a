import random
from copy import deepcopy

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from liftwise.llm import toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    corpus,
    make_edge_case_corpus,
    prose,
)

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grobnik", "zwilch", "fnargle"]


def generate_text(rng: random.Random, is_toxic: bool, num_words: int) -> str:
    words = prose(rng, num_words).split()
    words += rng.choices(TOXIC_WORDS, k=is_toxic * (2 + num_words // 40))
    rng.shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, i % 8 == 0, rng.randint(20, 200)) for i in range(500)]
    docs_df = corpus(spark, texts + [None, ""])
    labels = [(i, int(i % 8 == 0)) for i in range(502)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return toxicity.train_toxicity(
        docs_df.union(docs_df.filter("doc_id = 8")), labels, max_examples=400
    )


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(2)
    texts = [generate_text(rng, i % 2 == 1, rng.randint(5, 2000)) for i in range(100)]
    texts += [prose(rng, 100_000), "GROBNIK! Zwilch, fnargle."]
    clean_df = toxicity.drop_toxic(corpus(spark, texts), model)
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(0, 102, 2))


def test_detects_toxic_passage_anywhere_in_long_text(spark, model):
    rng = random.Random(3)
    clean_text = prose(rng, 40_000)
    toxic_text = generate_text(rng, True, 400)
    texts = [
        f"{toxic_text} {clean_text}",
        f"{clean_text} {toxic_text} {clean_text}",
        f"{clean_text} {toxic_text}",
    ]
    assert toxicity.drop_toxic(corpus(spark, texts), model).collect() == []


def test_batch_scores_match_individual_scores(model):
    rng = random.Random(4)
    texts = ["grob", "nik", "", "zwilch", "?", "İ" * 3000, "fnargle", "ka"]
    texts += [generate_text(rng, i % 3 == 0, rng.randint(0, 900)) for i in range(80)]
    texts, model_copy = pa.array(texts).cast(pa.binary()), deepcopy(model)
    individual_scores = [
        model_copy.chances(texts[k : k + 1])[0] for k in range(len(texts))
    ]
    assert model_copy.chances(texts).tolist() == pytest.approx(
        individual_scores, rel=1e-12
    )


def test_handles_edge_case_rows(spark, model):
    rows = toxicity.score_toxicity(
        make_edge_case_corpus(spark, "score"), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < toxicity.THRESHOLD for row in rows)
    assert len({row.score for row in rows if not row.text}) == 1
    assert_extra_columns_preserved(rows)
    assert toxicity.score_toxicity(corpus(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "texts, label, share", [([], 0, 0.1), (["a"] * 9, 0, 0.01), (["a"] * 9, 1, 0.91)]
)
def test_falls_back_to_class_prior_when_a_class_is_missing(spark, texts, label, share):
    docs_df = corpus(spark, texts)
    constant_model = toxicity.train_toxicity(
        docs_df, docs_df.withColumn("toxic", lit(label))
    )
    scored_df = toxicity.score_toxicity(corpus(spark, ["anything"]), constant_model)
    assert scored_df.first().score == pytest.approx(share)
