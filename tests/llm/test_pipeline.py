"""End-to-end corpus pipeline tests on synthetic documents with injected duplicates and toxic text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from liftwise.llm import recipe
from liftwise.llm.corpus import materialise
from tests.llm.support import assert_extra_columns_preserved, make_edge_case_corpus
from tests.llm.test_packing import encoder, group_rows, decode_token_ids
from tests.llm.test_toxicity import generate_text

CLEAN, TOXIC = range(0, 240), range(240, 300)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    texts = [generate_text(rng, doc_id in TOXIC, 120) for doc_id in [*CLEAN, *TOXIC]]
    exact_duplicates = [text.replace(" ", " \n") for text in texts[:20]]
    near_duplicates = [text.replace("k", "K") for text in texts[10:40]]
    return texts + exact_duplicates + near_duplicates


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    doc_ids = range(len(texts))
    documents = {
        "doc_id": doc_ids,
        "text": texts,
        "source": ["abc"[doc_id % 3] for doc_id in doc_ids],
    }
    labels = {"doc_id": doc_ids, "toxic": [int(doc_id in TOXIC) for doc_id in doc_ids]}
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, folder, texts):
    examples = group_rows(
        corpus_pipeline.run(spark, folder).collect(), "example", "start"
    ).values()
    encode = encoder(recipe.load_vocabulary())
    assert all(
        decode_token_ids(*pieces) == encode(texts[pieces[0].doc_id])
        for pieces in examples
    )
    sample_counts = Counter(pieces[0].doc_id for pieces in examples)
    assert sample_counts.keys() <= set(CLEAN)
    # Weights of 3, 1 and 2 imply 2.25 epochs for the first source; the excess over the epoch cap
    # is redistributed to the other sources.
    epochs = [
        np.mean([sample_counts[doc_id] for doc_id in CLEAN[source::3]])
        for source in range(3)
    ]
    assert epochs == pytest.approx([2, 5 / 6, 5 / 3], abs=0.01)


@pytest.mark.parametrize("rows, counts", [(10, [10, 5, 4, 5]), (0, [0, 0, 0, 0])])
def test_stages_handle_edge_case_rows_and_empty_input(spark, folder, rows, counts):
    docs_df = input_df = make_edge_case_corpus(
        spark, "score", "kept", "component_id", "example"
    ).limit(rows)
    *preprocessing_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected_count in zip(preprocessing_stages, counts, strict=True):
        docs_df = materialise(stage(spark, docs_df, folder), name)
        assert (docs_df.dtypes, docs_df.count()) == (input_df.dtypes, expected_count)
    if rows:
        assert_extra_columns_preserved(docs_df.collect())
    assert pack(spark, input_df, folder).filter("start = 0").count() == rows
