"""From raw documents to packed training sequences.

Every stage takes (spark, docs, source_dir) and returns a DataFrame; ``run``
writes each result as Parquet and reads it again as the next stage's documents.
All but the last keep the columns of the documents table.  ``docs`` needs the
columns doc_id, text, lang, source and n_chars; others are carried along, even
if their names differ from these only in case.

Null texts count as empty.  Rows that are equal in doc_id and text share their
fate in every stage, but for near-duplicate removal, which keeps one of them.
An empty table passes all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.language import UNKNOWN, fit_languages, held_out, language_column
from millrace.llm.mixing import sample_to_targets, topic_by_pattern
from millrace.llm.packing import pack
from millrace.llm.passages import repeated_passages, without_spans
from millrace.llm.simhash import fingerprint_column, group_fingerprints
from millrace.llm.tables import pick, read_table, stored
from millrace.llm.tokens import default_tokenizer

# Share of the remaining tokens that the mixture keeps.
MIXTURE_SHARE = 0.9


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with numbers for column names, and the number of each name's first column."""
    names = [f"_{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), dict(reversed([*zip(docs.columns, names)]))


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts without a letter and those between two languages; ``lang`` becomes the predicted one."""
    labelled = pick(docs, doc_id="doc_id", text="text", lang="lang").filter(~held_out("doc_id"))
    model = fit_languages(labelled, "doc_id", "text", "lang")
    rows, at = _numbered(docs)
    found = rows.select("*", language_column(at["text"], model).alias("found"))
    kept = found.filter((F.col("found.lang") != UNKNOWN) & ~F.col("found.ambiguous"))
    return kept.withColumn(at["lang"], F.col("found.lang")).select(rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    rows, at = _numbered(docs)
    marked = stored(rows.select("*", F.col(at["doc_id"]).alias("key"), fingerprint_column(at["text"], 3).alias("fingerprint"),
                                F.monotonically_increasing_id().alias("row")), "marked_documents")
    keys = marked.select("key", "fingerprint", "row")
    holders = (keys.join(group_fingerprints(keys, 2), "fingerprint").filter(F.col("key").eqNullSafe(F.col("component_id")))
               .groupBy("component").agg(F.min("row").alias("row")))
    return marked.join(holders, "row", "left_semi").select(rows.columns).toDF(*docs.columns)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    spans = (repeated_passages(docs, "doc_id", "text").groupBy(F.col("doc_id").alias("key"), "version")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    rows, at = _numbered(docs)
    text, cut = at["text"], F.col("spans").isNotNull()
    joined = rows.join(spans, F.col(at["doc_id"]).eqNullSafe(F.col("key")) & (F.xxhash64(text) == F.col("version")), "left")
    left = joined.withColumn(text, without_spans(text, "spans")).filter(~cut | (F.trim(text) != ""))
    if "n_chars" in at:
        left = left.withColumn(at["n_chars"], F.when(cut, F.length(text)).otherwise(F.col(at["n_chars"])).cast("long"))
    return left.select(rows.columns).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample documents so that large sources, languages and kinds of text weigh less."""
    texts = pick(docs, doc_id="doc_id", text="text", source="source", lang="lang")
    sampled = (sample_to_targets(texts, "doc_id", "text", "source", "lang", topic_by_pattern("text"), MIXTURE_SHARE)
               .filter("sampled").select(F.col("doc_id").alias("key"), "version").distinct())
    rows, at = _numbered(docs)
    same = F.col(at["doc_id"]).eqNullSafe(F.col("key")) & (F.xxhash64(at["text"]) == F.col("version"))
    return rows.join(sampled, same, "left_semi").toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, as pieces with their ids."""
    return pack(docs, "doc_id", "text", default_tokenizer(), with_ids=True)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("shared passage removal", remove_shared_passages),
    ("mixture of sources", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last stage's stored result."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        done = stage(spark, docs, source_dir)
        docs = stored(_numbered(done)[0], name.replace(" ", "_")).toDF(*done.columns)
    return docs
