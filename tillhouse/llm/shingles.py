"""Runs of consecutive words as SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col


def word_ngrams(words: str, width: int, count: Column) -> Column:
    """The first ``count`` runs of ``width`` words, as structs that are null beyond the last word.

    Zipping shifted copies of the array stays in generated code, which a lambda would not.
    """
    return arrays_zip(*(F.slice(words, shift + 1, count) for shift in range(width)))


def ngram_words(run: str, width: int) -> list[Column]:
    """The first ``width`` words of one of the ``word_runs``."""
    return [col(run)[str(shift)] for shift in range(width)]
