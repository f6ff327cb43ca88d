"""Production settings shared by the corpus queries and the corpus pipeline."""

from pyspark.sql import DataFrame

from tillhouse.llm.corpus import is_in_fold, read_table
from tillhouse.llm.crf import LinearChainCRF
from tillhouse.llm.quality import fit_quality_model
from tillhouse.llm.tokenizer import Vocabulary, resolve_tokenizer_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
COUNTING_RANK_FILE = "byte_bpe_50k.tiktoken"
HELD_OUT_FOLD = 2
QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
NEIGHBOURS, QUERY_EVERY = 20, 20
NUM_SHARDS = 40


def get_training_vocabulary() -> Vocabulary:
    return Vocabulary(resolve_tokenizer_path(TRAINING_TOKENIZER), END_ID)


def train_quality_model(docs: DataFrame, data_dir: str) -> LinearChainCRF:
    """Fit the quality model on the labels in ``data_dir``, holding out one fold for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(
        docs, labels.filter(~is_in_fold(HELD_OUT_FOLD, QUALITY_FOLDS))
    )
