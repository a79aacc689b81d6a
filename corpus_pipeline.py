"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame: what it
keeps of ``docs``, with the same columns, except for the last, which returns
the packed pieces.  ``folder`` holds the tables ``labels`` and ``benchmark``.
``run`` writes each stage's result as Parquet in the session's shared folder
and reads it back for the next, so a lost executor never repeats a stage.
"""

from pyspark.sql import functions as F

from plover.llm import decontaminate, near_dedup, packing, secret_scan, toxicity
from plover.llm.columns import free_name
from plover.llm.queries import WORD_TOKENIZER
from plover.llm.tokens import tokenizer_path
from plover.session import new_folder
from plover.sources.tables import read_table


def without_toxic(spark, docs, folder):
    """Drop documents that the classifier finds toxic."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model).where(F.col(free_name("toxicity", docs)) < 0.5).select(*docs.columns)


def without_near_duplicates(spark, docs, folder):
    """Keep one document of each class of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark_copies(spark, docs, folder):
    """Drop documents that hold a copy of a test item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark, docs, folder):
    """Mask secrets in the texts; all documents stay, and ``n_chars``, if there, follows the masked text."""
    masked = secret_scan.mask_secrets(docs, secret_scan.fit(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark, docs, folder):
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark copies", without_benchmark_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark, folder):
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
