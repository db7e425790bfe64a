"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give identical blocks the same integer
id (the `name` column). Each round then assigns ids to pairs of adjacent ids, halving each document
until one id remains. Hashes are only used for bucketing, so collisions cannot cause false matches.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from liftwise.llm.corpus import (
    let,
    deduplicate_by_key,
    materialise,
    text_or_empty,
    join_results,
)
from liftwise.llm.lanes import SALT, with_group_leader, with_salt
from liftwise.session import get_shuffle_partitions
from liftwise.sources.scratch import temporary_folder

BLOCK_BYTES = 2048

# Values are sorted within hash buckets. An id encodes the rank, the slice (salt) and the bucket.
_BUCKETS = 1 << 22
_MAX_SLICES = 1 << 14

# Buckets with more blocks than this are salted into slices and sorted by multiple tasks.
BLOCKS_PER_SLICE = 256

# Sentinel that pads an unpaired trailing id. All real ids are greater.
_NO_NAME = 0


def normalised_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to a single space."""
    # The pattern skips single spaces, which avoids nearly all replacements.
    return regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ")


def _hash_bucket(*values: str) -> Column:
    return pmod(xxhash64(*values), lit(_BUCKETS))


def _split_into_blocks(docs: DataFrame, content: Column, block_bytes: int) -> DataFrame:
    """Explode documents into blocks, with the block count as `width`. Empty content is one block."""

    def to_blocks(data: Column) -> Column:
        num_blocks = greatest(ceil(length(data) / block_bytes), lit(1)).cast("int")
        return transform(
            sequence(lit(0), num_blocks - 1),
            lambda position: struct(
                position.alias("position"),
                num_blocks.alias("width"),
                substring(data, position * block_bytes + 1, block_bytes).alias("block"),
            ),
        )

    blocks = docs.select("doc_id", inline(let(content.cast("binary"), to_blocks)))
    return blocks.withColumn("bucket", _hash_bucket("block"))


def _salt_hot_buckets(blocks: DataFrame, temp_dir: str) -> DataFrame:
    """Salt hot buckets to spread their blocks across slices.

    Hot buckets are capped at four per shuffle partition to bound the broadcast size. Any bucket
    beyond the cap holds less than a quarter of an average partition's blocks.
    """
    hot_buckets = (
        blocks.groupBy("bucket")
        .count()
        .filter(col("count") > BLOCKS_PER_SLICE)
        .orderBy(desc("count"), "bucket")
        .limit(4 * get_shuffle_partitions(blocks.sparkSession))
    )
    num_slices = least(
        ceil(coalesce("count", lit(1)) / BLOCKS_PER_SLICE), lit(_MAX_SLICES)
    )
    return (
        blocks.join(
            broadcast(materialise(hot_buckets, "crowded", temp_dir)), "bucket", "left"
        )
        .withColumn("slice", pmod(xxhash64("doc_id", "position"), num_slices))
        .withColumn("sliced", col("count").isNotNull())
    )


def _assign_block_ids(blocks: DataFrame, temp_dir: str) -> DataFrame:
    """Assign ids to blocks with a single shuffle of their bytes.

    A block that appears in multiple slices gets a different id in each. One copy per slice retains
    its bytes, and those copies are compared to select the smallest id as the canonical one.
    """
    window = Window.partitionBy("bucket", "slice").orderBy("block")
    rank = dense_rank().over(window).cast("long")
    is_first_copy = row_number().over(window) == F.rank().over(window)
    ranked = _salt_hot_buckets(blocks, temp_dir).select(
        "doc_id",
        "position",
        "width",
        ((rank * _MAX_SLICES + col("slice")) * _BUCKETS + col("bucket")).alias("name"),
        when(col("sliced") & is_first_copy, col("block")).alias("block"),
    )
    block_ids = materialise(ranked, "blocks", temp_dir)
    id_mapping = block_ids.filter(col("block").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("block")).alias("agreed")
    )
    canonical_ids = block_ids.join(id_mapping, "name", "left").select(
        "doc_id", "position", "width", coalesce("agreed", "name").alias("name")
    )
    return materialise(canonical_ids, "names", temp_dir)


def _assign_pair_ids(names: DataFrame) -> DataFrame:
    """Replace each pair of adjacent ids in a document with a single id for that pair."""

    def pair_element(parity: int) -> Column:
        return F.max(
            when(col("position") % 2 == parity, col("name")).otherwise(_NO_NAME)
        )

    pairs = names.groupBy(
        "doc_id",
        shiftright("position", 1).alias("pair"),
        shiftright(col("width") + 1, 1).alias("width"),
    ).agg(pair_element(0).alias("left"), pair_element(1).alias("right"))
    pairs = with_salt(pairs, "doc_id", "pair")
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("left", "right"))
    pair_ids = (
        pairs.select("left", "right", SALT)
        .distinct()
        .withColumn("bucket", _hash_bucket("left", "right"))
        .withColumn("name", rank.cast("long") * _BUCKETS + col("bucket"))
    )
    return pairs.join(pair_ids, ["left", "right", SALT]).select(
        "doc_id", col("pair").alias("position"), "width", "name"
    )


def identities(
    docs: DataFrame, content: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return a (`level`, `name`) key per `doc_id`, shared if and only if `content` is equal."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    with temporary_folder(docs.sparkSession) as temp_dir:
        levels = [
            _assign_block_ids(_split_into_blocks(docs, content, block_bytes), temp_dir)
        ]
        max_blocks = levels[0].agg(F.max("width")).first()[0] or 1
        for _ in range((max_blocks - 1).bit_length()):
            levels.append(
                materialise(
                    _assign_pair_ids(levels[-1].filter(col("width") > 1)),
                    "names",
                    temp_dir,
                )
            )
        content_keys = (
            ids.filter(col("width") == 1).select(
                "doc_id", lit(level).alias("level"), "name"
            )
            for level, ids in enumerate(levels)
        )
        return materialise(reduce(DataFrame.unionByName, content_keys), "identities")


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Flag exact duplicates by adding `keep_id`, `group_size` and `kept` to every document.

    Texts are compared after collapsing whitespace, and the smallest id in each duplicate group is
    kept. Null and empty texts match each other, but not whitespace-only text. Rows are
    deduplicated by id, rows with a null id are dropped, and other columns pass through unless
    overwritten by a result column of the same name.
    """
    docs = deduplicate_by_key(docs)
    groups = with_group_leader(
        identities(docs, normalised_text(), block_bytes), ["level", "name"]
    )
    dedup_results = groups.select(
        "doc_id",
        col("leader").alias("keep_id"),
        "group_size",
        (col("doc_id") == col("leader")).alias("kept"),
    )
    return join_results(docs, dedup_results)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the documents that `mark_exact_duplicates` keeps, with their columns unchanged."""
    docs = deduplicate_by_key(docs)
    content_keys = identities(docs, normalised_text(), block_bytes)
    keep_ids = content_keys.groupBy("level", "name").agg(
        F.min("doc_id").alias("doc_id")
    )
    return docs.join(keep_ids, "doc_id", "left_semi")
