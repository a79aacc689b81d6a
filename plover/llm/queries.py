"""The corpus operators applied to the stored tables of a dataset folder.

``documents`` has ``doc_id, text``; ``labels`` marks some of them as toxic;
``benchmark`` holds test items; ``pages`` has ``page_id, url``.
"""

from pyspark.sql import functions as F

from plover.llm import (
    decontaminate,
    digest_index,
    fingerprints,
    licenses,
    near_dedup,
    packing,
    secret_scan,
    token_alignment,
    token_counts,
    toxicity,
    url_filter,
)
from plover.llm.tokens import tokenizer_path
from plover.session import cut_lineage, new_folder
from plover.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def packed_sequences(spark, folder):
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER))


def document_secrets(spark, folder):
    """Per document, how many secrets each pattern finds, and where all of them stand."""
    docs = read_table(spark, folder, "documents")
    found = secret_scan.with_secrets(docs.select("doc_id", "text"), secret_scan.fit(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    patterns = F.filter("secrets", lambda s: s["kind"] != "model")
    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(patterns), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"), count("model"))


def toxicity_scores(spark, folder):
    """Every document's toxicity, learned from the labels outside a held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark, folder):
    """Every document with the class of near copies it belongs to."""
    return near_dedup.near_duplicate_classes(read_table(spark, folder, "documents"))


def benchmark_copies(spark, folder):
    """Passages of documents that copy a test item, edited ones too."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")) \
        .drop("text_id")


def document_token_counts(spark, folder):
    """Every document's length in greedy word pieces."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer_path(WORD_TOKENIZER)).select("doc_id", "n_tokens")


# host, path, verdict
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_verdicts(spark, folder):
    """Every page's URL judged by the URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)


def license_scan(spark, folder):
    """Per document, the license names and notices in its text."""
    return licenses.license_report(read_table(spark, folder, "documents"))


def document_fingerprints(spark, folder):
    """Every document's fingerprint beside that of a half-edited copy and of the next document.

    ``n_near`` counts the documents within ten bits, itself included, for ids divisible by 100.
    """
    made = cut_lineage(fingerprints.edited_fingerprints(read_table(spark, folder, "documents")))
    asked = F.col("doc_id") % 100 == 0
    queries = made.where(asked).select(F.col("hi").alias("qhi"), F.col("lo").alias("qlo")).distinct()
    near = fingerprints.find_near(made.groupBy("hi", "lo").agg(F.count("*").alias("n")), queries) \
        .groupBy(F.col("qhi").alias("hi"), F.col("qlo").alias("lo")).agg(F.sum("n").alias("n_near"))
    return made.join(near, ["hi", "lo"], "left").withColumn("n_near", F.when(asked, F.col("n_near"))).drop("hi", "lo")


def exact_duplicates(spark, folder):
    """Every document with the one that stays of those with the same text, through a new index of digests."""
    return digest_index.DigestIndex(spark, new_folder(spark, "digests")).add(read_table(spark, folder, "documents"))


def aligned_tokens(spark, folder):
    """Every document's tokens by two tokenizers, grouped where both end, with the corpus-wide counts of their pairs."""
    aligned = token_alignment.align(read_table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))
    stored = new_folder(spark, "aligned-tokens")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", groups, "links").write.parquet(stored)
    return token_alignment.score_links(spark.read.parquet(stored))
