"""Main text extraction from web pages using a conditional random field over leaf blocks."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode_outer

from liftwise.llm.batches import decode_strings
from liftwise.llm.corpus import materialise, text_bytes, sample_training_rows
from liftwise.llm.crf import ChainCRF
from liftwise.llm.page_blocks import parse_blocks
from liftwise.llm.page_layouts import generate_layout_examples
from liftwise.sources.scratch import temporary_folder

BLOCK_SEPARATOR = "\n\n"

# Maximum number of training chains and of blocks per chain.
MAX_CHAINS = 1500
CHAIN_BLOCKS = 32

# Number of corpus pages and synthetic layout pages used for weakly supervised training.
MARKED_PAGES = 300
LAYOUT_PAGES = 600

_MAIN_REGIONS = frozenset({"region=article", "region=headline"})


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return `html` and `main_text` for pages whose tags or class names identify an article."""

    def extract_article_text(html: str) -> str:
        main_blocks = [
            block for block in parse_blocks(html) if block.features & _MAIN_REGIONS
        ]
        has_article = any("region=article" in block.features for block in main_blocks)
        return BLOCK_SEPARATOR.join(block.text for block in main_blocks if has_article)

    @arrow_udf("string")
    def label_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(map(extract_article_text, decode_strings(htmls)), pa.string())

    labelled_df = pages.select("html", label_udf(text_bytes("html")).alias("main_text"))
    return labelled_df.filter(col("main_text") != "")


def build_weakly_labelled_pages(
    pages: DataFrame, sample_size: int = MARKED_PAGES
) -> DataFrame:
    """Combine up to `sample_size` markup-labelled pages with synthetic pages in common layouts."""
    layouts = pa.table(
        list(zip(*generate_layout_examples(LAYOUT_PAGES))), ["html", "main_text"]
    )
    labelled_df = label_by_markup(
        sample_training_rows(pages.select("html"), "html", sample_size)
    )
    return labelled_df.unionByName(pages.sparkSession.createDataFrame(layouts))


def _build_labelled_chains(html: str, main_text: str) -> list[dict]:
    """Label blocks by matching them to `main_text` paragraphs in order, then split into chains.

    Paragraphs that do not appear in the page are skipped.
    """
    blocks = parse_blocks(html)
    block_texts = {block.text for block in blocks}
    paragraphs = (
        " ".join(paragraph.split()) for paragraph in main_text.split(BLOCK_SEPARATOR)
    )
    unmatched = [paragraph for paragraph in paragraphs if paragraph in block_texts][
        ::-1
    ]
    items = []
    for block in blocks:
        is_main = unmatched[-1:] == [block.text]
        if is_main:
            unmatched.pop()
        items.append({"features": sorted(block.features), "is_main": is_main})
    return [
        items[start : start + CHAIN_BLOCKS]
        for start in range(0, len(items), CHAIN_BLOCKS)
    ]


def train_extractor(labelled_df: DataFrame, max_chains: int = MAX_CHAINS) -> ChainCRF:
    """Train a CRF on pages with `html` and `main_text` (paragraphs separated by blank lines).

    Pages are parsed and split into chains on the executors, and at most `max_chains` distinct
    chains are sampled for training. Pages with a null in either column are skipped.
    """
    item_type = pa.struct({"features": pa.list_(pa.string()), "is_main": pa.bool_()})

    @arrow_udf("array<array<struct<features array<string>, is_main boolean>>>")
    def chains_udf(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
        chains = list(
            map(
                _build_labelled_chains,
                decode_strings(htmls),
                decode_strings(main_texts),
            )
        )
        return pa.array(chains, pa.list_(pa.list_(item_type)))

    valid_df = labelled_df.dropna(subset=["html", "main_text"])
    chain = explode_outer(
        chains_udf(text_bytes("html"), text_bytes("main_text"))
    ).alias("chain")
    with temporary_folder(labelled_df.sparkSession) as temp_dir:
        chains_df = materialise(
            valid_df.select(chain).distinct(), "chains", temp_dir
        ).dropna()
        chains = (
            sample_training_rows(chains_df, "chain", max_chains)
            .toArrow()["chain"]
            .to_pylist()
        )
    return ChainCRF.fit(
        [[block["features"] for block in chain] for chain in chains],
        [[block["is_main"] for block in chain] for chain in chains],
    )


def extract_main_text(pages: DataFrame, model: ChainCRF) -> DataFrame:
    """Add a `text` column containing the `html` blocks that the model labels as main text.

    HTML character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by a blank line. Each row is processed independently and in full, so
    duplicate rows and nulls in other columns pass through. Null pages and pages without main text
    produce an empty string. An existing `text` column is overwritten.
    """

    def extract_page_text(html: str) -> str:
        blocks = parse_blocks(html)
        labels = model.decode([block.features for block in blocks])
        return BLOCK_SEPARATOR.join(
            block.text for block, is_main in zip(blocks, labels) if is_main
        )

    @arrow_udf("string")
    def extract_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(map(extract_page_text, decode_strings(htmls)), pa.string())

    return pages.withColumn("text", extract_udf(text_bytes("html")))
