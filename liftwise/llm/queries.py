"""Corpus queries over a warehouse folder. Each query takes `(spark, folder)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2

from liftwise.llm import (
    block_naming,
    line_chunks,
    main_text,
    neighbours,
    packing,
    recipe,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from liftwise.llm.corpus import text_bytes
from liftwise.sources.warehouse import Warehouse


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return (
        Warehouse(spark, folder)
        .table("documents")
        .select("doc_id", "text", *extra_columns)
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by cosine similarity."""
    vectors = Warehouse(spark, folder).table("embeddings")
    queries = vectors.filter(col("vec_id") % recipe.QUERY_STRIDE == 0)
    top_k = neighbours.nearest_neighbours(vectors, queries, recipe.NUM_NEIGHBOURS)
    return top_k.sortWithinPartitions("query_id", "rank")


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = Warehouse(spark, folder).table("pages")
    model = main_text.train_extractor(main_text.build_weakly_labelled_pages(pages))
    return main_text.extract_main_text(pages, model).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove chunks of two or more consecutive lines that occur earlier in the corpus."""
    return line_chunks.remove_repeated_chunks(_read_documents(spark, folder))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalised text."""
    digest = sha2(block_naming.normalised_text(), 256)
    docs = _read_documents(spark, folder).withColumn("text_sha256", digest)
    marked = block_naming.mark_exact_duplicates(docs)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the 25% holdout labels."""
    model = recipe.train_toxicity_model(Warehouse(spark, folder))
    return toxicity.score_toxicity(_read_documents(spark, folder), model).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many words the curriculum uses from each document, and at which training steps."""
    usage = recipe.plan_mix(_read_documents(spark, folder, "source")).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "steps"
    )


def linked_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating duplicates."""
    docs = _read_documents(spark, folder).withColumns(
        {
            "size": length(text_bytes()).cast("long") + 1,
            "text_crc32": crc32(text_bytes()),
        }
    )
    return sharding.assign_shards(
        docs, sharding.link_exact_duplicates(docs), recipe.NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    pieces = packing.split_documents(
        _read_documents(spark, folder), recipe.load_vocabulary(), recipe.DOCUMENT_LIMITS
    )
    packed = packing.pack_tightly(pieces, ["doc_id", "start"], recipe.DOCUMENT_LIMITS)
    return packed.select(*recipe.PIECE_COLUMNS)


def conversation_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack conversations into fine-tuning sequences, with token ids and loss masks."""
    turns = Warehouse(spark, folder).table("conversations")
    limits = recipe.CONVERSATION_LIMITS
    pieces = packing.build_conversation_pieces(turns, recipe.load_vocabulary(), limits)
    return packing.pack(pieces, ["conv_id", "start"], limits)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and summarise the result for each document."""
    size = length(text_bytes()).cast("long")
    return repeats.remove_repeated_strings(_read_documents(spark, folder)).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    marked = simhash.mark_near_duplicates(_read_documents(spark, folder))
    return marked.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")
