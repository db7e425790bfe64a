"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from liftwise.llm import curriculum, toxicity
from liftwise.llm.packing import SequenceLimits
from liftwise.llm.tokens import Vocabulary
from liftwise.sources.warehouse import Warehouse

NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50

NUM_SHARDS = 16

# Sources start with equal weights. By the end of training, the first of every three has doubled
# its weight and the second has decayed to zero, giving an overall ratio of 3:1:2.
SCHEDULE_CYCLE = ([2, 4], [2, 0], [2, 2])
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
DOCUMENT_LIMITS = SequenceLimits(tokens=2048, segments=128, loss_tokens=2048)
CONVERSATION_LIMITS = SequenceLimits(tokens=4096, segments=8, loss_tokens=3072)
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def is_held_out() -> Column:
    """Return whether a document is in the toxicity model's 25% holdout set."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(warehouse: Warehouse) -> toxicity.ToxicityModel:
    """Train a toxicity model on the `documents` and `labels` tables, excluding held-out labels."""
    labels = warehouse.table("labels").filter(~is_held_out())
    return toxicity.train_toxicity(warehouse.table("documents"), labels)


def plan_mix(docs: DataFrame) -> curriculum.MixPlan:
    """Plan the source-mixing curriculum for `docs` using the production settings."""
    schedules = curriculum.assign_schedules_round_robin(docs, SCHEDULE_CYCLE)
    return curriculum.plan_mix(docs, schedules, BUDGET_SHARE, MAX_EPOCHS)


def load_vocabulary() -> Vocabulary:
    """Load the production tokenizer from `TOKENIZER_DIR`."""
    return Vocabulary.load(TOKENIZER_FILE, EOS_TOKEN_ID)
