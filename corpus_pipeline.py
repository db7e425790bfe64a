"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder containing the tables. All
stages but the last return input rows and preserve the input schema, regardless of column names.
Empty input produces empty output, null text is treated as empty, and text is never truncated.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    struct,
)

from liftwise.llm import block_naming, packing, recipe, simhash, toxicity
from liftwise.llm.corpus import materialise
from liftwise.session import build_session
from liftwise.sources.scratch import temporary_folder
from liftwise.sources.warehouse import Warehouse


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows, scoring each independently with a model trained on the `sf_dir` labels."""
    return toxicity.drop_toxic(
        docs, recipe.train_toxicity_model(Warehouse(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Rows with a null id are dropped."""
    return block_naming.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with a null id are dropped."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to the source mix, in curriculum order.

    A null source is treated as a separate source. Rows are deduplicated by id, and rows with a
    null id or no words are dropped.
    """
    return recipe.plan_mix(docs).arrange(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including repeats; return one row per chunk with its `token_ids`.

    Chunks are pooled in input file order, so sequence ids follow the curriculum.
    `example` distinguishes repeated occurrences of a document.
    """
    example_id = monotonically_increasing_id().alias("example")
    split = struct(
        input_file_name().alias("file"), input_file_block_start().alias("block")
    )
    examples = docs.select("doc_id", "text", split.alias("place"), example_id)
    passthrough_cols = ["doc_id", "place", "example"]
    chunks = packing.split_documents(
        examples, recipe.load_vocabulary(), recipe.DOCUMENT_LIMITS, passthrough_cols
    )
    packed = packing.pack_tightly(
        chunks, ["place", "example", "start"], recipe.DOCUMENT_LIMITS
    )
    return packed.select(*recipe.PIECE_COLUMNS, "example", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table, materialising each stage's output."""
    docs = Warehouse(spark, sf_dir).table("documents")
    *prep_stages, (last_name, last_stage) = STAGES
    with temporary_folder(spark) as temp_dir:
        for name, stage in prep_stages:
            docs = materialise(stage(spark, docs, sf_dir), name, temp_dir)
        return materialise(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the packed sequences, as Parquet"
    )
    options = parser.parse_args()
    finished = packing.sequences(run(build_session(), options.tables))
    finished.orderBy("sequence_id").write.parquet(options.output)
