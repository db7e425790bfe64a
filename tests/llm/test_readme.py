"""Check that the corpus preparation example in the README runs unmodified."""

import re
from pathlib import Path


def test_corpus_example(spark, small_folder):
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    section = readme.split("## Preparing training corpora")[1]
    namespace = {
        "spark": spark,
        "pages": spark.read.parquet(f"{small_folder}/pages.parquet"),
    }
    exec(re.search(r"```python\n(.*?)```", section, re.DOTALL)[1], namespace)
    sequence_lengths = [
        sum(row.segment_lengths) for row in namespace["sequences"].collect()
    ]
    assert len(sequence_lengths) > 10 and max(sequence_lengths) <= 1024
